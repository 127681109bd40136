-- Missing unit costs filled with the item's mean known cost; waste recomputed on filled lots.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), means AS (
    SELECT item_name, ROUND(AVG(CAST(unit_cost_usd AS DECIMAL(18, 2)) * 100)) / 100 AS m
    FROM current_lots WHERE unit_cost_usd IS NOT NULL AND item_name IS NOT NULL GROUP BY item_name
), joined AS (
    SELECT c.*, CASE WHEN c.unit_cost_usd IS NULL THEN m.m END AS filled
    FROM current_lots c LEFT JOIN means m ON c.item_name = m.item_name
)
SELECT record_id, item_name, COALESCE(unit_cost_usd, CAST(filled AS DOUBLE)) AS unit_cost_usd,
       filled IS NOT NULL AS cost_imputed,
       CASE WHEN filled IS NULL THEN waste_value_usd
            WHEN qty_remaining IS NULL THEN NULL
            WHEN days_until_expiry < 30 THEN CAST(ROUND(CAST(filled AS DECIMAL(18, 2)) * qty_remaining, 2) AS DOUBLE)
            ELSE 0.0 END AS waste_value_usd
FROM joined
