-- Households without exactly one head or with several spouses.
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_batches AS (
    SELECT b.batch_id FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
    WHERE b.received_at = l.latest
), current_rows AS (
    SELECT DISTINCT p.* FROM person_records p
    WHERE p.batch_id IN (SELECT batch_id FROM current_batches)
), c AS (
    SELECT serial, year, count(*) FILTER (WHERE relate = 1) AS heads, count(*) FILTER (WHERE relate = 2) AS spouses
    FROM current_rows GROUP BY serial, year
)
SELECT serial, year, heads, spouses,
       CASE WHEN heads = 0 THEN 'no_head' WHEN heads > 1 THEN 'many_heads' ELSE 'many_spouses' END AS problem
FROM c WHERE heads <> 1 OR spouses > 1
