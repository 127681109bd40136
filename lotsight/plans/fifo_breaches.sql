-- Expired lots left over although newer lots received before their expiry were used.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT o.record_id, o.hospital_name, o.ward, o.item_name, o.received_date, o.qty_remaining, o.waste_value_usd,
       COUNT(*) AS newer_lots_used, CAST(SUM(n.qty_received - n.qty_remaining) AS BIGINT) AS newer_units_used
FROM fact o JOIN fact n
  ON o.hospital_name = n.hospital_name AND o.ward = n.ward AND o.item_name = n.item_name
 AND n.received_date > o.received_date AND n.received_date <= o.received_date + o.shelf_life_days
WHERE o.is_expired AND o.qty_remaining > 0 AND n.qty_remaining >= 0 AND n.qty_remaining < n.qty_received
GROUP BY ALL
