-- Current lots with a missing name and which names are missing.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
)
SELECT record_id, batch_id,
       concat_ws(',', CASE WHEN hospital_name IS NULL THEN 'hospital_name' END, CASE WHEN ward IS NULL THEN 'ward' END,
                 CASE WHEN supplier_name IS NULL THEN 'supplier_name' END, CASE WHEN category IS NULL THEN 'category' END,
                 CASE WHEN item_name IS NULL THEN 'item_name' END) AS missing
FROM current_lots
WHERE hospital_name IS NULL OR ward IS NULL OR supplier_name IS NULL OR category IS NULL OR item_name IS NULL
