-- Row counts of the five dimensions, the fact and the three Gold tables after a full refresh.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT 'dim_hospital' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT hospital_name FROM current_lots)
UNION ALL SELECT 'dim_ward', COUNT(*) FROM (SELECT DISTINCT ward FROM current_lots)
UNION ALL SELECT 'dim_category', COUNT(*) FROM (SELECT DISTINCT category FROM current_lots)
UNION ALL SELECT 'dim_item', COUNT(*) FROM (SELECT DISTINCT item_name FROM current_lots)
UNION ALL SELECT 'dim_supplier', COUNT(*) FROM (SELECT DISTINCT supplier_name FROM current_lots)
UNION ALL SELECT 'fact_supply_inventory', COUNT(*) FROM fact
UNION ALL SELECT 'kpi_waste_summary' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT procurement_month FROM fact)
UNION ALL SELECT 'kpi_waste_by_location', COUNT(*) FROM (SELECT DISTINCT hospital_name, ward FROM fact)
UNION ALL SELECT 'kpi_supplier_item', COUNT(*) FROM (SELECT DISTINCT supplier_name, item_name, category FROM fact)
