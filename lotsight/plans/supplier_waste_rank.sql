-- Every supplier ranked on exact waste; ties share a rank, nulls last.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_supplier AS (
    SELECT supplier_name, SUM(CAST(waste_value_usd AS DECIMAL(18, 2))) AS waste
    FROM fact GROUP BY supplier_name
)
SELECT supplier_name, CAST(waste AS DOUBLE) AS total_waste_value,
       CAST(rank() OVER (ORDER BY waste DESC NULLS LAST) AS INTEGER) AS supplier_rank
FROM per_supplier
