-- Monthly waste rounded to cents with a running total, months as text, null first.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_month AS (
    SELECT procurement_month, ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS monthly
    FROM fact GROUP BY procurement_month
)
SELECT procurement_month, CAST(monthly AS DOUBLE) AS monthly_waste,
       CAST(SUM(monthly) OVER (ORDER BY procurement_month ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total_waste
FROM per_month
ORDER BY procurement_month ASC NULLS FIRST
