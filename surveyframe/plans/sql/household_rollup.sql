-- Household size, relation counts, household weight and state per (serial, year).
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_batches AS (
    SELECT b.batch_id FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
    WHERE b.received_at = l.latest
), current_rows AS (
    SELECT DISTINCT p.* FROM person_records p
    WHERE p.batch_id IN (SELECT batch_id FROM current_batches)
)
SELECT serial, year, count(DISTINCT pernum) AS persons,
       count(*) FILTER (WHERE relate = 1) AS heads, count(*) FILTER (WHERE relate = 2) AS spouses,
       count(*) FILTER (WHERE related = 1114) AS partners, count(*) FILTER (WHERE relate = 3) AS children,
       max(hhwt) AS hhwt, max(statefip) AS statefip
FROM current_rows GROUP BY serial, year
