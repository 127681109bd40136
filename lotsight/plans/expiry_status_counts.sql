-- Fact lots labelled Expired or Not Expired by the landed flag.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT CASE WHEN is_expired THEN 'Expired' ELSE 'Not Expired' END AS label,
       CAST(COUNT(*) AS BIGINT) AS total_count
FROM fact GROUP BY 1
