-- The five suppliers with the most waste, ties by name.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT supplier_name, CAST(ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_waste
FROM fact GROUP BY supplier_name
ORDER BY total_waste DESC NULLS LAST, supplier_name ASC
LIMIT 5
