-- The Silver fact rows, as the CSV export reads them back.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), hospitals AS (
    SELECT hospital_name, CAST(row_number() OVER (ORDER BY hospital_name ASC NULLS FIRST) AS INTEGER) AS hospital_id
    FROM (SELECT DISTINCT hospital_name FROM current_lots)
), wards AS (
    SELECT ward, CAST(row_number() OVER (ORDER BY ward ASC NULLS FIRST) AS INTEGER) AS ward_id
    FROM (SELECT DISTINCT ward FROM current_lots)
), categories AS (
    SELECT category, CAST(row_number() OVER (ORDER BY category ASC NULLS FIRST) AS INTEGER) AS category_id
    FROM (SELECT DISTINCT category FROM current_lots)
), items AS (
    SELECT item_name, CAST(row_number() OVER (ORDER BY item_name ASC NULLS FIRST) AS INTEGER) AS item_id
    FROM (SELECT DISTINCT item_name FROM current_lots)
), suppliers AS (
    SELECT supplier_name, CAST(row_number() OVER (ORDER BY supplier_name ASC NULLS FIRST) AS INTEGER) AS supplier_id
    FROM (SELECT DISTINCT supplier_name FROM current_lots)
)
SELECT c.record_id, h.hospital_id, w.ward_id, k.category_id, i.item_id, s.supplier_id,
       c.received_date, c.expiry_date, c.shelf_life_days, c.days_until_expiry, c.is_expired,
       c.qty_received, c.qty_remaining, c.unit_cost_usd, c.waste_value_usd, c.procurement_month
FROM current_lots c
JOIN hospitals h ON c.hospital_name = h.hospital_name
JOIN wards w ON c.ward = w.ward
JOIN categories k ON c.category = k.category
JOIN items i ON c.item_name = i.item_name
JOIN suppliers s ON c.supplier_name = s.supplier_name
