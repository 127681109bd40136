-- Fact lots and their share per band of days left.
WITH current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT * FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), banded AS (
    SELECT CASE WHEN days_until_expiry IS NULL THEN 'unknown'
                WHEN days_until_expiry < 0 THEN 'expired'
                WHEN days_until_expiry <= 10 THEN 'critical'
                WHEN days_until_expiry <= 30 THEN 'at_risk'
                ELSE 'safe' END AS band
    FROM fact
), per_band AS (
    SELECT band, COUNT(*) AS lots FROM banded GROUP BY band
)
SELECT band, CAST(lots AS BIGINT) AS lots,
       100.0 * CAST(lots AS DOUBLE) / CAST((SELECT SUM(lots) FROM per_band) AS DOUBLE) AS share_pct
FROM per_band
