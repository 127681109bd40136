-- Locations with positive exact waste and their expired lots.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT hospital_name, ward,
       CAST(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))) AS DOUBLE) AS total_waste_usd,
       CAST(COUNT(CASE WHEN is_expired THEN 1 END) AS BIGINT) AS expired_count
FROM fact GROUP BY hospital_name, ward
HAVING SUM(CAST(waste_value_usd AS DECIMAL(18, 2))) > 0
ORDER BY total_waste_usd DESC, hospital_name, ward
