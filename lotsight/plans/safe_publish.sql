-- The published location KPI table.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT
    hospital_name,
    ward,
    CAST(ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_waste_usd,
    CAST(COUNT(CASE WHEN is_expired THEN 1 END) AS BIGINT) AS expired_count,
    CAST(COUNT(CASE WHEN days_until_expiry BETWEEN 0 AND 30 THEN 1 END) AS BIGINT) AS at_risk_count,
    CAST(SUM(qty_remaining) AS BIGINT) AS total_qty_remaining
FROM fact
GROUP BY hospital_name, ward
