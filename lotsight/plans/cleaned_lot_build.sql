-- Current lots with one spelling per name, item mean costs where missing, and fresh expiry fields.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), names AS (
    SELECT record_id, col, nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS bare
    FROM (SELECT record_id, hospital_name, ward, supplier_name, category, item_name FROM current_lots)
    UNPIVOT (name FOR col IN (hospital_name, ward, supplier_name, category, item_name))
), chosen AS (
    SELECT col, lower(bare) AS alike, bare AS cleaned FROM names WHERE bare IS NOT NULL
    GROUP BY col, bare
    QUALIFY row_number() OVER (PARTITION BY col, lower(bare) ORDER BY COUNT(*) DESC, bare) = 1
), cleaned AS (
    SELECT record_id, MAX(CASE WHEN n.col = 'hospital_name' THEN cleaned END) AS hospital_name,
           MAX(CASE WHEN n.col = 'ward' THEN cleaned END) AS ward,
           MAX(CASE WHEN n.col = 'supplier_name' THEN cleaned END) AS supplier_name,
           MAX(CASE WHEN n.col = 'category' THEN cleaned END) AS category,
           MAX(CASE WHEN n.col = 'item_name' THEN cleaned END) AS item_name
    FROM names n JOIN chosen c ON n.col = c.col AND lower(n.bare) = c.alike GROUP BY record_id
), lots AS (
    SELECT c.record_id, n.hospital_name, n.ward, n.supplier_name, n.category, n.item_name, c.received_date,
           CAST(c.received_date + c.shelf_life_days AS DATE) AS expiry_date, c.shelf_life_days,
           CAST(date_diff('day', DATE '2025-06-01', CAST(c.received_date + c.shelf_life_days AS DATE)) AS INTEGER) AS days,
           c.qty_received, c.qty_remaining, CAST(c.unit_cost_usd AS DECIMAL(18, 2)) AS cost
    FROM current_lots c LEFT JOIN cleaned n USING (record_id)
), means AS (
    SELECT item_name, ((2 * CAST(SUM(cost * 100) AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100 AS mean
    FROM lots WHERE cost IS NOT NULL AND item_name IS NOT NULL GROUP BY item_name
), priced AS (
    SELECT l.*, COALESCE(l.cost, CAST(m.mean AS DECIMAL(18, 2))) AS price FROM lots l LEFT JOIN means m USING (item_name)
)
SELECT record_id, hospital_name, ward, supplier_name, category, item_name, received_date, expiry_date, shelf_life_days,
       days AS days_until_expiry, days < 0 AS is_expired, qty_received, qty_remaining,
       CAST(price AS DOUBLE) AS unit_cost_usd,
       CASE WHEN days < 30 THEN CAST(price * qty_remaining AS DOUBLE) ELSE 0.0 END AS waste_value_usd,
       strftime(received_date, '%Y-%m') AS procurement_month
FROM priced
