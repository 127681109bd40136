-- Ward type with the most waste over rounded location totals.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_location AS (
    SELECT hospital_name, ward, ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w FROM fact GROUP BY hospital_name, ward
)
SELECT ward, CAST(SUM(w) AS DOUBLE) AS total_waste_usd
FROM per_location GROUP BY ward
ORDER BY SUM(w) DESC NULLS LAST, ward ASC LIMIT 1
