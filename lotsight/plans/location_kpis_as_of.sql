-- Location KPIs with days, expired flag and waste recomputed as of 2025-06-01.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), aged AS (
    SELECT hospital_name, ward, qty_remaining, date_diff('day', DATE '2025-06-01', expiry_date) AS days,
           CASE WHEN date_diff('day', DATE '2025-06-01', expiry_date) < 30
                THEN ROUND(CAST(unit_cost_usd AS DECIMAL(18, 2)) * qty_remaining, 2) ELSE 0 END AS w
    FROM fact
)
SELECT hospital_name, ward, CAST(ROUND(SUM(w), 2) AS DOUBLE) AS total_waste_usd,
       CAST(COUNT(CASE WHEN days < 0 THEN 1 END) AS BIGINT) AS expired_count,
       CAST(COUNT(CASE WHEN days BETWEEN 0 AND 30 THEN 1 END) AS BIGINT) AS at_risk_count,
       CAST(SUM(qty_remaining) AS BIGINT) AS total_qty_remaining
FROM aged GROUP BY hospital_name, ward
