-- Different items that each hospital took in, counted anew for every span of its months.
WITH current_lots AS (
  SELECT * FROM supply_lots
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
  SELECT * FROM current_lots
  WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
    AND category IS NOT NULL AND item_name IS NOT NULL
), months AS (
  SELECT DISTINCT hospital_name, strftime(received_date, '%Y-%m') AS month FROM fact
)
SELECT f.hospital_name, a.month AS from_month, b.month AS to_month, count(DISTINCT f.item_name) AS items
FROM months a JOIN months b ON a.hospital_name = b.hospital_name AND a.month <= b.month
JOIN fact f ON f.hospital_name = a.hospital_name AND strftime(f.received_date, '%Y-%m') BETWEEN a.month AND b.month
GROUP BY ALL
