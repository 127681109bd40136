-- Per hospital: files, files landing over 2 days after extract, worst delay, undeclared files.
WITH d AS (
    SELECT *, date_diff('day', extract_date, CAST(timezone('UTC', landed_at) AS DATE)) AS delay FROM load_batches
)
SELECT hospital_name, CAST(COUNT(*) AS BIGINT) AS files, CAST(COUNT(CASE WHEN delay > 2 THEN 1 END) AS BIGINT) AS late_files,
       CAST(MAX(delay) AS INTEGER) AS max_delay_days,
       CAST(COUNT(CASE WHEN declared_rows IS NULL THEN 1 END) AS BIGINT) AS undeclared_files
FROM d GROUP BY hospital_name
