-- Every fact lot 0 to 10 days from expiry, soonest first.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT record_id, hospital_name, ward, supplier_name, category, item_name, expiry_date,
       days_until_expiry, qty_remaining, unit_cost_usd,
       CAST(ROUND(CAST(unit_cost_usd AS DECIMAL(18, 2)) * qty_remaining, 2) AS DOUBLE) AS stock_value_usd
FROM fact WHERE days_until_expiry BETWEEN 0 AND 10
ORDER BY days_until_expiry, record_id
