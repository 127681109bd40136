-- Per hospital and coming week (1-8 from 2025-06-01): lots expiring and their stock value.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), upcoming AS (
    SELECT *, date_diff('day', DATE '2025-06-01', expiry_date) AS d FROM fact WHERE expiry_date IS NOT NULL
)
SELECT hospital_name, CAST(d // 7 + 1 AS INTEGER) AS week, CAST(COUNT(*) AS BIGINT) AS lots,
       CAST(ROUND(SUM(CAST(unit_cost_usd AS DECIMAL(18, 2)) * qty_remaining), 2) AS DOUBLE) AS stock_value_usd
FROM upcoming WHERE d >= 0 AND d < 56 GROUP BY hospital_name, d // 7 + 1
