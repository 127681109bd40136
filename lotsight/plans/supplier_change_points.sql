-- The month from which each supplier's monthly waste has another level: every split of its months is tried.
WITH current_lots AS (
  SELECT * FROM supply_lots
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
  SELECT * FROM current_lots
  WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
    AND category IS NOT NULL AND item_name IS NOT NULL
), monthly AS (
  SELECT supplier_name, date_trunc('month', received_date)::DATE AS month, sum(coalesce(round(waste_value_usd * 100), 0))::HUGEINT AS cents
  FROM fact GROUP BY ALL
), calendar AS (
  SELECT supplier_name, unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS month
  FROM (SELECT supplier_name, min(month) AS first, max(month) AS last FROM monthly GROUP BY supplier_name)
), series AS (
  SELECT supplier_name, month, coalesce(cents, 0) AS cents FROM calendar LEFT JOIN monthly USING (supplier_name, month)
), splits AS (
  SELECT b.supplier_name, b.month, count(*) FILTER (a.month < b.month) AS n, count(*) FILTER (a.month >= b.month) AS m,
    coalesce(sum(a.cents) FILTER (a.month < b.month), 0)::HUGEINT AS s, sum(a.cents) FILTER (a.month >= b.month)::HUGEINT AS t,
    sum(a.cents * a.cents)::HUGEINT AS squares
  FROM series a JOIN series b USING (supplier_name) GROUP BY ALL HAVING n > 0
), best AS (
  SELECT * FROM splits QUALIFY row_number() OVER (
    PARTITION BY supplier_name ORDER BY squares - s * s / n::DOUBLE - t * t / m::DOUBLE, month) = 1
)
SELECT supplier_name, strftime(month, '%Y-%m') AS change_month, s / n / 100 AS mean_before_usd, t / m / 100 AS mean_after_usd,
  1 - (squares - s * s / n::DOUBLE - t * t / m::DOUBLE) / (squares - (s + t) * (s + t) / (n + m)::DOUBLE) AS explained
FROM best WHERE (n + m) * squares > (s + t) * (s + t)
