-- Supplier with the most waste over its rounded supplier-item totals, with expired and critical lots.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_triple AS (
    SELECT supplier_name, item_name, category, ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w,
           COUNT(CASE WHEN is_expired THEN 1 END) AS e,
           COUNT(CASE WHEN days_until_expiry BETWEEN 0 AND 10 THEN 1 END) AS c
    FROM fact GROUP BY supplier_name, item_name, category
)
SELECT supplier_name, CAST(SUM(w) AS DOUBLE) AS total_waste_usd,
       CAST(SUM(e) AS BIGINT) AS expired_count, CAST(SUM(c) AS BIGINT) AS critical_zone_count
FROM per_triple GROUP BY supplier_name
ORDER BY SUM(w) DESC NULLS LAST, supplier_name ASC
LIMIT 1
