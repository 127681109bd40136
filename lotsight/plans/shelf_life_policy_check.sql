-- Each current lot against its category's shelf-life rule.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
)
SELECT c.record_id, c.category, c.shelf_life_days, r.min_days, r.max_days,
       CASE WHEN r.category IS NOT NULL THEN c.shelf_life_days BETWEEN r.min_days AND r.max_days END AS in_policy
FROM current_lots c LEFT JOIN shelf_life_rules r ON c.category = r.category
