-- Supplier waste over the mean supplier waste.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_triple AS (
    SELECT supplier_name, item_name, category, ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w
    FROM fact GROUP BY supplier_name, item_name, category
), per_supplier AS (
    SELECT supplier_name, SUM(w) AS w FROM per_triple GROUP BY supplier_name
), mean AS (
    SELECT CAST(SUM(w) AS DOUBLE) / COUNT(w) AS m FROM per_supplier
)
SELECT supplier_name, CAST(w AS DOUBLE) AS total_waste_usd,
       CASE WHEN m <> 0 THEN CAST(w AS DOUBLE) / m END AS waste_index
FROM per_supplier, mean
