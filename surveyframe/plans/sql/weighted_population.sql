-- Summed person weights and sample rows per year, state and sex.
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_batches AS (
    SELECT b.batch_id FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
    WHERE b.received_at = l.latest
), current_rows AS (
    SELECT DISTINCT p.* FROM person_records p
    WHERE p.batch_id IN (SELECT batch_id FROM current_batches)
)
SELECT year, statefip, sex, CASE WHEN count(*) FILTER (WHERE perwt IS NULL) = 0 THEN sum(perwt) END AS population,
       count(*) AS persons
FROM current_rows GROUP BY year, statefip, sex
