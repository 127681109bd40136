-- Share of lots still in stock by age, with lots not yet used up at risk until they were last seen.
WITH cut AS (
  SELECT batch_id, max(extract_date) AS extract_date FROM load_batches GROUP BY batch_id
), seen AS (
  SELECT *, greatest(date_diff('day', received_date, extract_date), 0) AS age
  FROM supply_lots JOIN cut USING (batch_id) WHERE qty_remaining >= 0 AND extract_date IS NOT NULL AND received_date IS NOT NULL
), lots AS (
  SELECT category, min(age) FILTER (qty_remaining = 0) OVER lot AS used, max(age) OVER lot AS seen
  FROM seen WINDOW lot AS (PARTITION BY record_id)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), ages AS (
  SELECT category, used AS age_days, count(*) AS used_up FROM lots WHERE used IS NOT NULL GROUP BY ALL
), risk AS (
  SELECT a.category, a.age_days, a.used_up, count(*) AS at_risk
  FROM ages a JOIN lots l ON a.category IS NOT DISTINCT FROM l.category AND coalesce(l.used, l.seen) >= a.age_days GROUP BY ALL
)
SELECT category, age_days::INTEGER AS age_days, at_risk, used_up,
  product(1 - used_up / at_risk) OVER (PARTITION BY category ORDER BY age_days) AS in_stock_share
FROM risk
