-- Hospital-ward locations of fact lots and distinct hospitals among them.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), locations AS (
    SELECT DISTINCT hospital_name, ward FROM fact
)
SELECT CAST(COUNT(*) AS BIGINT) AS location_count, CAST(COUNT(DISTINCT hospital_name) AS BIGINT) AS hospital_count
FROM locations
