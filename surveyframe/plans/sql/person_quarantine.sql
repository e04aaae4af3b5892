-- Current rows failing validation with the first failed rule.
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_batches AS (
    SELECT b.batch_id FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
    WHERE b.received_at = l.latest
), current_rows AS (
    SELECT DISTINCT p.* FROM person_records p
    WHERE p.batch_id IN (SELECT batch_id FROM current_batches)
), r AS (
    SELECT serial, year, pernum, batch_id, CASE
        WHEN perwt IS NULL OR perwt <= 0 THEN 'bad_weight'
        WHEN age IS NULL OR age < 0 OR age > 120 THEN 'bad_age'
        WHEN relate IS NULL OR related IS NULL THEN 'missing_relate'
        WHEN sex IS NULL OR sex NOT IN (1, 2) THEN 'bad_sex'
        WHEN marst IS NULL THEN 'bad_marst'
        WHEN educ IS NULL OR educ = 99 THEN 'bad_educ' END AS reason
    FROM current_rows
)
SELECT * FROM r WHERE reason IS NOT NULL
