-- Current lots re-aged at every Sunday from 2024-06-02 to 2025-06-01 (brute force over all pairs).
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), dates AS (
    SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2024-06-02', DATE '2025-06-01', INTERVAL 7 DAY) t(d)
), aged AS (
    SELECT a.as_of, date_diff('day', a.as_of, c.expiry_date) AS days,
           ROUND(CAST(c.unit_cost_usd AS DECIMAL(18, 2)) * c.qty_remaining, 2) AS v
    FROM dates a JOIN current_lots c ON c.received_date <= a.as_of AND c.expiry_date IS NOT NULL
)
SELECT d.as_of, CAST(COUNT(days) AS BIGINT) AS lots,
       CAST(COUNT(CASE WHEN days < 0 THEN 1 END) AS BIGINT) AS expired_lots,
       CAST(COUNT(CASE WHEN days BETWEEN 0 AND 10 THEN 1 END) AS BIGINT) AS critical_lots,
       CAST(COALESCE(SUM(CASE WHEN days < 30 THEN v END), 0) AS DOUBLE) AS waste_usd
FROM dates d LEFT JOIN aged USING (as_of) GROUP BY d.as_of ORDER BY d.as_of
