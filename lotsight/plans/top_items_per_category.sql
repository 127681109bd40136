-- Items with the top three distinct exact waste totals per category.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_item AS (
    SELECT category, item_name, SUM(CAST(waste_value_usd AS DECIMAL(18, 2))) AS waste
    FROM fact GROUP BY category, item_name
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY waste DESC NULLS LAST) AS rk FROM per_item
)
SELECT category, item_name, CAST(waste AS DOUBLE) AS total_waste_usd
FROM ranked WHERE rk <= 3
ORDER BY category, rk, item_name
