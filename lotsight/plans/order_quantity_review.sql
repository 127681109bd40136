-- Order sizes that would have been enough for nine in ten expired lots, and what they would save.
WITH current_lots AS (
  SELECT * FROM supply_lots
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
  SELECT * FROM current_lots
  WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
    AND category IS NOT NULL AND item_name IS NOT NULL
), finished AS (
  SELECT *, qty_received - qty_remaining AS used,
    quantile_disc(qty_received - qty_remaining, 0.9) OVER (PARTITION BY hospital_name, item_name) AS enough
  FROM fact WHERE is_expired AND qty_remaining BETWEEN 0 AND qty_received
), cut AS (
  SELECT *, greatest(least(qty_remaining, qty_received - enough), 0) AS saved FROM finished
)
SELECT hospital_name, item_name, count(*) AS lots, min(enough) AS enough_qty, sum(saved)::BIGINT AS units_saved,
  coalesce(round(sum(unit_cost_usd::DECIMAL(18, 2) * saved), 2), 0)::DOUBLE AS saved_usd,
  sum(greatest(used - enough, 0))::BIGINT AS units_short
FROM cut GROUP BY ALL
