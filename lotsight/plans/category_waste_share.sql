-- Category waste over rounded supplier-item totals and its share of all waste.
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
), per_category AS (
    SELECT category, SUM(w) AS w FROM per_triple GROUP BY category
), grand AS (
    SELECT SUM(w) AS g FROM per_category
)
SELECT category, CAST(w AS DOUBLE) AS total_waste_usd,
       CASE WHEN g <> 0 THEN 100.0 * CAST(w AS DOUBLE) / CAST(g AS DOUBLE) END AS share_pct
FROM per_category, grand
