-- Null count of every landed lot column.
SELECT
    CAST(COUNT(*) FILTER (WHERE record_id IS NULL) AS BIGINT) AS record_id,
    CAST(COUNT(*) FILTER (WHERE batch_id IS NULL) AS BIGINT) AS batch_id,
    CAST(COUNT(*) FILTER (WHERE hospital_name IS NULL) AS BIGINT) AS hospital_name,
    CAST(COUNT(*) FILTER (WHERE ward IS NULL) AS BIGINT) AS ward,
    CAST(COUNT(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS supplier_name,
    CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS category,
    CAST(COUNT(*) FILTER (WHERE item_name IS NULL) AS BIGINT) AS item_name,
    CAST(COUNT(*) FILTER (WHERE received_date IS NULL) AS BIGINT) AS received_date,
    CAST(COUNT(*) FILTER (WHERE expiry_date IS NULL) AS BIGINT) AS expiry_date,
    CAST(COUNT(*) FILTER (WHERE shelf_life_days IS NULL) AS BIGINT) AS shelf_life_days,
    CAST(COUNT(*) FILTER (WHERE days_until_expiry IS NULL) AS BIGINT) AS days_until_expiry,
    CAST(COUNT(*) FILTER (WHERE is_expired IS NULL) AS BIGINT) AS is_expired,
    CAST(COUNT(*) FILTER (WHERE qty_received IS NULL) AS BIGINT) AS qty_received,
    CAST(COUNT(*) FILTER (WHERE qty_remaining IS NULL) AS BIGINT) AS qty_remaining,
    CAST(COUNT(*) FILTER (WHERE unit_cost_usd IS NULL) AS BIGINT) AS unit_cost_usd,
    CAST(COUNT(*) FILTER (WHERE waste_value_usd IS NULL) AS BIGINT) AS waste_value_usd,
    CAST(COUNT(*) FILTER (WHERE procurement_month IS NULL) AS BIGINT) AS procurement_month,
    CAST(COUNT(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS loaded_at
FROM supply_lots
