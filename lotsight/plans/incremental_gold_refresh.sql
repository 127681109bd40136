-- Waste and expired lots of every row of the three Gold tables, as a full rebuild gives them.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT *, CAST(waste_value_usd AS DECIMAL(18, 2)) AS waste FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
)
SELECT 'kpi_waste_summary' AS table_name, procurement_month, CAST(NULL AS VARCHAR) AS hospital_name, CAST(NULL AS VARCHAR) AS ward,
       CAST(NULL AS VARCHAR) AS supplier_name, CAST(NULL AS VARCHAR) AS item_name, CAST(NULL AS VARCHAR) AS category,
       CAST(SUM(waste) AS DOUBLE) AS total_waste_usd, COUNT(CASE WHEN is_expired THEN 1 END) AS expired_count
FROM fact GROUP BY procurement_month
UNION ALL
SELECT 'kpi_waste_by_location', NULL, hospital_name, ward, NULL, NULL, NULL,
       CAST(SUM(waste) AS DOUBLE), COUNT(CASE WHEN is_expired THEN 1 END)
FROM fact GROUP BY hospital_name, ward
UNION ALL
SELECT 'kpi_supplier_item', NULL, NULL, NULL, supplier_name, item_name, category,
       CAST(SUM(waste) AS DOUBLE), COUNT(CASE WHEN is_expired THEN 1 END)
FROM fact GROUP BY supplier_name, item_name, category
