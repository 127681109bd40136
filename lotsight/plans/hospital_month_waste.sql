-- Lots, expired lots and rounded waste per hospital and receipt month.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT hospital_name, procurement_month, CAST(COUNT(*) AS BIGINT) AS lots,
       CAST(COUNT(CASE WHEN is_expired THEN 1 END) AS BIGINT) AS expired_count,
       CAST(ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_waste_usd
FROM fact GROUP BY hospital_name, procurement_month
