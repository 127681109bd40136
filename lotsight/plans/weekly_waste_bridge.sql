-- Known waste at every weekly refresh, compared lot by lot with the refresh before it.
WITH refreshes AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-07 04:30:00+00', TIMESTAMPTZ '2026-12-27 04:30:00+00', INTERVAL 7 DAY)) AS refresh
), wanted AS (
  SELECT refresh FROM refreshes
  WHERE refresh >= (SELECT min(loaded_at) FROM supply_lots) AND refresh - INTERVAL 7 DAY < (SELECT max(loaded_at) FROM supply_lots)
), known AS (
  SELECT refresh, record_id, coalesce(waste_value_usd, 0)::DECIMAL(18, 2) AS waste
  FROM wanted JOIN supply_lots ON loaded_at <= refresh
  QUALIFY row_number() OVER (PARTITION BY refresh, record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), compared AS (
  SELECT now.refresh, now.waste, earlier.waste AS was
  FROM known now LEFT JOIN known earlier ON now.record_id = earlier.record_id AND now.refresh = earlier.refresh + INTERVAL 7 DAY
)
SELECT (refresh AT TIME ZONE 'UTC')::DATE AS refresh_date,
  coalesce(sum(was), 0)::DOUBLE AS opening_usd,
  count(*) FILTER (was IS NULL) AS new_lots,
  coalesce(sum(waste) FILTER (was IS NULL), 0)::DOUBLE AS new_usd,
  count(*) FILTER (waste <> was) AS corrected_lots,
  coalesce(sum(waste - was), 0)::DOUBLE AS corrected_usd,
  sum(waste)::DOUBLE AS closing_usd
FROM compared GROUP BY refresh
