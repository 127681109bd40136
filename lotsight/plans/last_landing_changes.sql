-- Lots that the last day with a landing added or changed, beside what was known before that day.
WITH last AS (
    SELECT date_trunc('day', max(loaded_at)) AS start FROM supply_lots
),
versions AS (
    SELECT l.*, l.loaded_at >= last.start AS landed,
        row_number() OVER (PARTITION BY l.record_id, l.loaded_at >= last.start ORDER BY l.loaded_at DESC, l.batch_id DESC) AS n
    FROM supply_lots l, last
),
known AS (
    SELECT record_id, qty_remaining, waste_value_usd FROM versions WHERE NOT landed AND n = 1
)
SELECT
    v.record_id,
    v.batch_id,
    k.record_id IS NULL AS is_new,
    k.qty_remaining AS qty_before,
    v.qty_remaining AS qty_after,
    k.waste_value_usd AS waste_before_usd,
    v.waste_value_usd AS waste_after_usd
FROM versions v
LEFT JOIN known k ON k.record_id = v.record_id
WHERE v.landed AND v.n = 1
    AND (k.record_id IS NULL OR k.qty_remaining IS DISTINCT FROM v.qty_remaining OR k.waste_value_usd IS DISTINCT FROM v.waste_value_usd)
