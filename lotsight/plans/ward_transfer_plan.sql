-- How many units of each critical lot move to which ward: stretches of spare units and of unmet needs that overlap.
WITH current_lots AS (
  SELECT * FROM supply_lots
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
  SELECT * FROM current_lots
  WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
    AND category IS NOT NULL AND item_name IS NOT NULL
), wards AS (
  SELECT hospital_name, item_name, ward,
    10 * sum(CASE WHEN qty_remaining BETWEEN 0 AND qty_received THEN qty_received - qty_remaining ELSE 0 END)::BIGINT
      // greatest(date_diff('day', min(received_date), DATE '2025-06-01'), 1) AS need,
    coalesce(sum(qty_remaining) FILTER (days_until_expiry BETWEEN 0 AND 10 AND qty_remaining > 0), 0)::BIGINT AS own
  FROM fact GROUP BY ALL
), kept AS (
  SELECT record_id, hospital_name, item_name, ward, days_until_expiry, need, qty_remaining,
    sum(qty_remaining) OVER (PARTITION BY hospital_name, item_name, ward ORDER BY days_until_expiry, record_id) AS total
  FROM fact JOIN wards USING (hospital_name, item_name, ward)
  WHERE days_until_expiry BETWEEN 0 AND 10 AND qty_remaining > 0
), spare AS (
  SELECT *, sum(units) OVER (PARTITION BY hospital_name, item_name ORDER BY days_until_expiry, record_id) AS up_to
  FROM (SELECT *, least(greatest(total - need, 0), qty_remaining) AS units FROM kept) WHERE units > 0
), wanted AS (
  SELECT *, sum(need - own) OVER (PARTITION BY hospital_name, item_name ORDER BY need - own DESC, ward) AS up_to
  FROM wards WHERE need > own
)
SELECT s.record_id, s.hospital_name, s.item_name, s.ward AS from_ward, w.ward AS to_ward,
  (least(s.up_to, w.up_to) - greatest(s.up_to - s.units, w.up_to - (w.need - w.own)))::BIGINT AS units
FROM spare s JOIN wanted w USING (hospital_name, item_name)
WHERE least(s.up_to, w.up_to) > greatest(s.up_to - s.units, w.up_to - (w.need - w.own))
