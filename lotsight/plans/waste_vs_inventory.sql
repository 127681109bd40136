-- Per receipt month: waste, summed unit cost, stock value and waste share of stock value.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_month AS (
    SELECT procurement_month, SUM(CAST(waste_value_usd AS DECIMAL(18, 2))) AS w, SUM(CAST(unit_cost_usd AS DECIMAL(18, 2))) AS c,
           SUM(CAST(unit_cost_usd AS DECIMAL(18, 2)) * qty_remaining) AS s
    FROM fact GROUP BY procurement_month
)
SELECT procurement_month, CAST(ROUND(w, 2) AS DOUBLE) AS total_waste_value_usd,
       CAST(ROUND(c, 2) AS DOUBLE) AS total_inventory_value_usd,
       CAST(ROUND(s, 2) AS DOUBLE) AS stock_value_usd,
       CASE WHEN s <> 0 THEN 100.0 * CAST(w AS DOUBLE) / CAST(s AS DOUBLE) END AS waste_share_pct
FROM per_month
