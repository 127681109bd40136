-- Landing files delivered more than once.
SELECT file_name, CAST(COUNT(*) AS BIGINT) AS deliveries, MIN(landed_at) AS first_landed_at,
       MAX(landed_at) AS last_landed_at, list(batch_id ORDER BY batch_id) AS batch_ids
FROM load_batches GROUP BY file_name HAVING COUNT(*) > 1
