-- One-row executive summary over fact lots.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT CAST(ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_waste_usd,
       CAST(ROUND(COALESCE(SUM(CASE WHEN is_expired THEN CAST(unit_cost_usd AS DECIMAL(18, 2)) * qty_remaining END), 0), 2) AS DOUBLE) AS expired_stock_value_usd,
       CAST(COUNT(CASE WHEN days_until_expiry BETWEEN 0 AND 10 THEN 1 END) AS BIGINT) AS critical_count,
       CAST(COUNT(CASE WHEN days_until_expiry BETWEEN 0 AND 30 THEN 1 END) AS BIGINT) AS at_risk_count
FROM fact
