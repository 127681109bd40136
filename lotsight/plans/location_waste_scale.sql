-- Minimum, exact median and maximum of rounded location waste.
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
SELECT MIN(CAST(w * 100 AS DOUBLE)) / 100 AS min_val,
       quantile_cont(CAST(w * 100 AS DOUBLE), 0.5) / 100 AS mid_val,
       MAX(CAST(w * 100 AS DOUBLE)) / 100 AS max_val
FROM per_location
