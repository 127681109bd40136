-- Per supplier: waste, waste index, expired share, late first landings and category mismatches.
WITH current AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), first_landing AS (
    SELECT record_id, CAST(loaded_at AS DATE) - received_date > 14 AS late FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at, batch_id) = 1
), per_supplier AS (
    SELECT supplier_name,
           count(*) AS lots,
           round(sum(CAST(waste_value_usd AS DECIMAL(18, 4))), 2) AS waste,
           count(*) FILTER (is_expired) AS expired,
           count(*) FILTER (late) AS late_lots,
           count(*) FILTER (
               item_name IN (SELECT item_name FROM supply_catalog WHERE item_name IS NOT NULL)
               AND NOT EXISTS (FROM supply_catalog c WHERE c.item_name = current.item_name AND c.category = current.category)
           ) AS category_mismatches
    FROM current JOIN first_landing USING (record_id)
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
    GROUP BY supplier_name
)
SELECT supplier_name,
       lots,
       CAST(waste AS DOUBLE) AS total_waste_usd,
       CAST(waste AS DOUBLE) / nullif((SELECT CAST(sum(waste) AS DOUBLE) / count(waste) FROM per_supplier), 0) AS waste_index,
       100.0 * expired / lots AS expired_share_pct,
       late_lots,
       category_mismatches
FROM per_supplier
