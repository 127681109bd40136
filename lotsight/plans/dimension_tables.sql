-- The five name dimensions over current lots with dense ids, NULL first, in one long table.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), names AS (
    SELECT DISTINCT 'hospital' AS dimension, hospital_name AS name FROM current_lots
    UNION ALL SELECT DISTINCT 'ward', ward FROM current_lots
    UNION ALL SELECT DISTINCT 'category', category FROM current_lots
    UNION ALL SELECT DISTINCT 'item', item_name FROM current_lots
    UNION ALL SELECT DISTINCT 'supplier', supplier_name FROM current_lots
)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY name ASC NULLS FIRST) AS INTEGER) AS id, name
FROM names
