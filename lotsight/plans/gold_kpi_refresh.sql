-- Row counts of the three Gold tables built from one Silver run.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT 'kpi_waste_summary' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT procurement_month FROM fact)
UNION ALL SELECT 'kpi_waste_by_location', COUNT(*) FROM (SELECT DISTINCT hospital_name, ward FROM fact)
UNION ALL SELECT 'kpi_supplier_item', COUNT(*) FROM (SELECT DISTINCT supplier_name, item_name, category FROM fact)
