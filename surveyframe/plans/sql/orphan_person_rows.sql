-- Person rows per batch_id that the batch manifest does not list.
SELECT batch_id, count(*) AS rows FROM person_records
WHERE batch_id NOT IN (SELECT batch_id FROM extract_batches WHERE batch_id IS NOT NULL)
GROUP BY batch_id
