-- Distinct households per year and state over rows of current batches.
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_batches AS (
    SELECT b.batch_id FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
    WHERE b.received_at = l.latest
)
SELECT year, statefip, count(DISTINCT serial) AS households FROM person_records
WHERE batch_id IN (SELECT batch_id FROM current_batches)
GROUP BY year, statefip
