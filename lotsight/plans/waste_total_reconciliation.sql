-- Total waste as five reports see it and whether it matches the monthly table.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), monthly AS (
    SELECT procurement_month, ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w FROM fact GROUP BY procurement_month
), totals AS (
    SELECT 'kpi_waste_summary' AS source, SUM(w) AS t FROM monthly
    UNION ALL
    SELECT 'kpi_waste_by_location', SUM(w) FROM (SELECT ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w FROM fact GROUP BY hospital_name, ward)
    UNION ALL
    SELECT 'kpi_supplier_item', SUM(w) FROM (SELECT ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w FROM fact GROUP BY supplier_name, item_name, category)
    UNION ALL
    SELECT 'waste_by_category', SUM(w) FROM (SELECT ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w FROM fact GROUP BY category)
    UNION ALL
    SELECT 'cumulative_monthly_waste',
           (SELECT r FROM (SELECT procurement_month, SUM(w) OVER (ORDER BY procurement_month ASC NULLS FIRST) AS r
                           FROM monthly)
            ORDER BY procurement_month DESC NULLS LAST LIMIT 1)
)
SELECT source, CAST(t AS DOUBLE) AS total_waste_usd,
       COALESCE(t = (SELECT t FROM totals WHERE source = 'kpi_waste_summary'), false) AS matches
FROM totals
