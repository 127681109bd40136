-- Expiry fields of each current lot recomputed as of 2025-06-01.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), d AS (
    SELECT *, CAST(received_date + shelf_life_days AS DATE) AS e FROM current_lots
), dd AS (
    SELECT *, date_diff('day', DATE '2025-06-01', e) AS days FROM d
)
SELECT record_id, e AS expiry_date, CAST(days AS INTEGER) AS days_until_expiry, days < 0 AS is_expired,
       CASE WHEN days < 30 THEN CAST(ROUND(CAST(unit_cost_usd AS DECIMAL(18, 2)) * qty_remaining, 2) AS DOUBLE) ELSE 0.0 END AS waste_value_usd,
       strftime(received_date, '%Y-%m') AS procurement_month
FROM dd
