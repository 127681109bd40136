-- Waste per name after two refreshes; names are numbered in the order of the refreshes that met them.
WITH early_lots AS (
  SELECT * FROM supply_lots WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), all_lots AS (
  SELECT * FROM supply_lots
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), used AS (
  SELECT 1 AS run, unnest(['hospital', 'ward', 'category', 'item', 'supplier']) AS dimension,
    unnest([hospital_name, ward, category, item_name, supplier_name]) AS name, waste_value_usd FROM early_lots
  UNION ALL
  SELECT 2, unnest(['hospital', 'ward', 'category', 'item', 'supplier']),
    unnest([hospital_name, ward, category, item_name, supplier_name]), waste_value_usd FROM all_lots
), names AS (
  SELECT dimension, name, row_number() OVER (PARTITION BY dimension ORDER BY min(run), name)::INTEGER AS id
  FROM used WHERE name IS NOT NULL GROUP BY dimension, name
), sums AS (
  SELECT dimension, name, count(*) AS lots, round(sum(waste_value_usd::DECIMAL(18, 2)), 2)::DOUBLE AS total_waste_usd
  FROM used WHERE run = 2 GROUP BY dimension, name
)
SELECT dimension, id, name, coalesce(lots, 0) AS lots, total_waste_usd FROM names LEFT JOIN sums USING (dimension, name)
UNION ALL
SELECT dimension, NULL, NULL, lots, total_waste_usd FROM sums WHERE name IS NULL
