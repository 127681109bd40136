-- Hospital and supplier names spelled several ways that differ only in case or outer spaces.
WITH long AS (
    SELECT 'hospital_name' AS column_name, hospital_name AS raw FROM supply_lots WHERE hospital_name IS NOT NULL
    UNION ALL
    SELECT 'supplier_name', supplier_name FROM supply_lots WHERE supplier_name IS NOT NULL
)
SELECT column_name, lower(trim(raw)) AS normalized_name, CAST(COUNT(DISTINCT raw) AS BIGINT) AS spellings,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM long GROUP BY column_name, lower(trim(raw)) HAVING COUNT(DISTINCT raw) >= 2
