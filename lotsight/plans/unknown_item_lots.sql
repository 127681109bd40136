-- Item names of current lots that match no catalog item exactly.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
)
SELECT item_name, CAST(COUNT(*) AS BIGINT) AS lots FROM current_lots
WHERE item_name IS NOT NULL AND item_name NOT IN (SELECT item_name FROM supply_catalog WHERE item_name IS NOT NULL)
GROUP BY item_name
