-- Declared against delivered rows per batch, distinct rows, late rows and status.
WITH latest AS (
    SELECT file_name, max(received_at) AS latest FROM extract_batches GROUP BY file_name
), delivered AS (
    SELECT p.batch_id, count(*) AS delivered_rows,
           count(*) FILTER (WHERE p.ingested_at > b.received_at + INTERVAL 1 DAY) AS late_rows
    FROM person_records p JOIN extract_batches b ON p.batch_id = b.batch_id GROUP BY p.batch_id
), distinct_rows AS (
    SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM person_records) GROUP BY batch_id
)
SELECT b.batch_id, b.file_name, b.year, b.received_at, b.declared_rows,
       coalesce(d.delivered_rows, 0) AS delivered_rows, coalesce(x.distinct_rows, 0) AS distinct_rows,
       b.declared_rows <> coalesce(d.delivered_rows, 0) AS mismatch,
       CASE WHEN b.received_at < l.latest THEN 'superseded' ELSE 'current' END AS status,
       coalesce(d.late_rows, 0) AS late_rows
FROM extract_batches b JOIN latest l ON b.file_name = l.file_name
LEFT JOIN delivered d ON b.batch_id = d.batch_id
LEFT JOIN distinct_rows x ON b.batch_id = x.batch_id
