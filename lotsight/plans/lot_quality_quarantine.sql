-- Distinct landed lines failing a validation rule, with the first rule failed.
WITH lines AS (
    SELECT DISTINCT ON (record_id, batch_id) * FROM supply_lots
), checked AS (
    SELECT record_id, batch_id,
        CASE
            WHEN COALESCE(trim(hospital_name) = '', true) OR COALESCE(trim(ward) = '', true)
              OR COALESCE(trim(supplier_name) = '', true) OR COALESCE(trim(category) = '', true)
              OR COALESCE(trim(item_name) = '', true) THEN 'missing_name'
            WHEN COALESCE(procurement_month <> strftime(received_date, '%Y-%m'), true) THEN 'bad_month'
            WHEN COALESCE(NOT (qty_remaining >= 0 AND qty_received > 0), true) THEN 'bad_quantity'
            WHEN COALESCE(NOT (unit_cost_usd > 0), true) THEN 'bad_cost'
            WHEN COALESCE(expiry_date <> CAST(received_date + shelf_life_days AS DATE), true) THEN 'bad_expiry'
            WHEN COALESCE(days_until_expiry <> date_diff('day', DATE '2025-06-01', expiry_date), true)
              OR COALESCE(is_expired <> (days_until_expiry < 0), true)
              OR COALESCE(ROUND(CAST(waste_value_usd AS DECIMAL(18, 2)) * 100)
                          <> CASE WHEN days_until_expiry < 30
                                  THEN ROUND(CAST(unit_cost_usd AS DECIMAL(18, 2)) * qty_remaining * 100) ELSE 0 END, true)
              THEN 'stale_derived'
        END AS reason
    FROM lines
)
SELECT record_id, batch_id, reason FROM checked WHERE reason IS NOT NULL
