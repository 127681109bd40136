-- Columns of the landed lot table with Spark type names and the line count.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM supply_lots) AS row_count
FROM (VALUES
    (1, 'record_id', 'string'), (2, 'batch_id', 'bigint'), (3, 'hospital_name', 'string'),
    (4, 'ward', 'string'), (5, 'supplier_name', 'string'), (6, 'category', 'string'),
    (7, 'item_name', 'string'), (8, 'received_date', 'date'), (9, 'expiry_date', 'date'),
    (10, 'shelf_life_days', 'int'), (11, 'days_until_expiry', 'int'), (12, 'is_expired', 'boolean'),
    (13, 'qty_received', 'int'), (14, 'qty_remaining', 'int'), (15, 'unit_cost_usd', 'double'),
    (16, 'waste_value_usd', 'double'), (17, 'procurement_month', 'string'), (18, 'loaded_at', 'timestamp')
) AS t(position, column_name, data_type)
