-- Share of each receipt month's value that had expired unused at each age.
WITH current_lots AS (
  SELECT * FROM supply_lots
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
  SELECT * FROM current_lots
  WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
    AND category IS NOT NULL AND item_name IS NOT NULL
), months AS (
  SELECT date_trunc('month', received_date)::DATE AS month, count(*) AS lots,
    coalesce(round(sum(unit_cost_usd::DECIMAL(18, 2) * qty_received), 2), 0)::DOUBLE AS received_usd
  FROM fact GROUP BY ALL
), ages AS (
  SELECT *, unnest(generate_series(30, date_diff('day', last_day(month), DATE '2025-06-01'), 30)) AS age_days FROM months
), expired AS (
  SELECT a.month, a.age_days, coalesce(round(sum(f.unit_cost_usd::DECIMAL(18, 2) * f.qty_remaining), 2), 0)::DOUBLE AS expired_usd
  FROM ages a LEFT JOIN fact f
    ON date_trunc('month', f.received_date) = a.month AND f.shelf_life_days < a.age_days AND f.qty_remaining > 0
  GROUP BY ALL
)
SELECT strftime(month, '%Y-%m') AS received_month, age_days::INTEGER AS age_days, lots, received_usd, expired_usd,
  CASE WHEN received_usd <> 0 THEN 100 * expired_usd / received_usd END AS expired_pct
FROM ages JOIN expired USING (month, age_days)
