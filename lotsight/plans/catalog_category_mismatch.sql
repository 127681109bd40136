-- Current lots whose category differs from the catalog category of their item.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
)
SELECT c.record_id, c.item_name, c.category AS lot_category, k.category AS catalog_category
FROM current_lots c JOIN supply_catalog k ON c.item_name = k.item_name
WHERE c.category IS NOT NULL AND c.category <> k.category
