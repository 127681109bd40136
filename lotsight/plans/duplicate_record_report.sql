-- Lot ids on more than one landed line and whether their versions differ.
SELECT record_id, CAST(COUNT(*) AS BIGINT) AS line_count, CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS batch_count,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       COUNT(DISTINCT ROW(hospital_name, ward, supplier_name, category, item_name, received_date, expiry_date,
                          shelf_life_days, days_until_expiry, is_expired, qty_received, qty_remaining,
                          unit_cost_usd, waste_value_usd, procurement_month)) > 1 AS differs
FROM supply_lots GROUP BY record_id HAVING COUNT(*) > 1
