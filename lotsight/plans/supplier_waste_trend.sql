-- Waste per supplier and month of receipt with change from the supplier's previous month.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_month AS (
    SELECT supplier_name, strftime(received_date, '%Y-%m') AS procurement_month, COUNT(*) AS lots, ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w
    FROM fact
    GROUP BY 1, 2
), with_prev AS (
    SELECT *, lag(w) OVER (PARTITION BY supplier_name ORDER BY procurement_month) AS p FROM per_month
)
SELECT supplier_name, procurement_month, CAST(lots AS BIGINT) AS lots, CAST(w AS DOUBLE) AS total_waste_usd,
       CASE WHEN p <> 0 THEN 100.0 * CAST(w - p AS DOUBLE) / CAST(p AS DOUBLE) END AS pct_change_prev
FROM with_prev
