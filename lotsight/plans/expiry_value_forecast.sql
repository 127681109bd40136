-- Per category and week from 2025-06-01: unexpired lots reaching expiry and their stock value.
WITH fact AS (
    SELECT *, received_date + shelf_life_days - DATE '2025-06-01' AS days FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
)
SELECT category,
       DATE '2025-06-01' + CAST(days // 7 * 7 AS INTEGER) AS week_start,
       count(*) AS lots,
       CAST(round(sum(CAST(unit_cost_usd AS DECIMAL(18, 4)) * qty_remaining), 2) AS DOUBLE) AS stock_value_usd
FROM fact
WHERE days >= 0
  AND hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
  AND category IS NOT NULL AND item_name IS NOT NULL
GROUP BY ALL
