-- Per hospital of first landings: lots, lots landing over 14 days after receipt, worst delay.
WITH first_lines AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at ASC, batch_id ASC) = 1
), late AS (
    SELECT hospital_name, date_diff('day', received_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS d FROM first_lines
)
SELECT hospital_name, CAST(COUNT(*) AS BIGINT) AS lots, CAST(COUNT(CASE WHEN d > 14 THEN 1 END) AS BIGINT) AS late_lots,
       CAST(MAX(d) AS INTEGER) AS max_lateness_days
FROM late GROUP BY hospital_name
