-- Monthly waste for yyyy-MM months with change from the previous month and from 2024-08.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_month AS (
    SELECT procurement_month, ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w
    FROM fact WHERE regexp_full_match(procurement_month, '[0-9]{4}-[0-9]{2}')
    GROUP BY procurement_month
), with_prev AS (
    SELECT procurement_month, w, lag(w) OVER (ORDER BY procurement_month) AS p,
           (SELECT MAX(w) FROM per_month WHERE procurement_month = '2024-08') AS b
    FROM per_month
)
SELECT procurement_month, CAST(w AS DOUBLE) AS total_waste_value_usd,
       CASE WHEN p <> 0 THEN 100.0 * CAST(w - p AS DOUBLE) / CAST(p AS DOUBLE) END AS pct_change_prev,
       CASE WHEN b <> 0 THEN 100.0 * CAST(w - b AS DOUBLE) / CAST(b AS DOUBLE) END AS pct_change_base
FROM with_prev ORDER BY procurement_month
