-- Hospital with the most lots 0 to 10 days from expiry.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT hospital_name, CAST(COUNT(*) AS BIGINT) AS count_critical_zone_items
FROM fact WHERE days_until_expiry BETWEEN 0 AND 10
GROUP BY hospital_name
ORDER BY count_critical_zone_items DESC, hospital_name ASC
LIMIT 1
