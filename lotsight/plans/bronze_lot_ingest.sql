-- Per landed file: lines loaded into Bronze against the manifest's declared count.
WITH per_batch AS (
    SELECT batch_id, COUNT(*) AS n FROM supply_lots GROUP BY batch_id
)
SELECT b.batch_id, b.file_name, b.hospital_name, b.landed_at, CAST(COALESCE(p.n, 0) AS BIGINT) AS lines_loaded,
       b.declared_rows,
       CASE WHEN b.declared_rows IS NULL THEN 'undeclared'
            WHEN b.declared_rows = COALESCE(p.n, 0) THEN 'ok' ELSE 'count_mismatch' END AS status
FROM load_batches b LEFT JOIN per_batch p ON b.batch_id = p.batch_id
