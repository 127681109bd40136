-- Ward types ranked by waste over rounded location totals, with expired and 0-30 day lots.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), per_location AS (
    SELECT hospital_name, ward, ROUND(SUM(CAST(waste_value_usd AS DECIMAL(18, 2))), 2) AS w,
           COUNT(CASE WHEN is_expired THEN 1 END) AS e,
           COUNT(CASE WHEN days_until_expiry BETWEEN 0 AND 30 THEN 1 END) AS r
    FROM fact GROUP BY hospital_name, ward
), per_ward AS (
    SELECT ward, COUNT(*) AS hospitals, SUM(w) AS w, SUM(e) AS e, SUM(r) AS r FROM per_location GROUP BY ward
)
SELECT ward, CAST(hospitals AS BIGINT) AS hospitals, CAST(w AS DOUBLE) AS total_waste_usd,
       CAST(e AS BIGINT) AS expired_count, CAST(r AS BIGINT) AS at_risk_count,
       CAST(rank() OVER (ORDER BY w DESC NULLS LAST) AS INTEGER) AS waste_rank
FROM per_ward
