-- Distinct person rows of known batches that no later delivery of the same file replaces.
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), current_batches AS (
    SELECT b.batch_id FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
    WHERE b.received_at = l.latest
)
SELECT DISTINCT p.* FROM person_records p
WHERE p.batch_id IN (SELECT batch_id FROM current_batches)
