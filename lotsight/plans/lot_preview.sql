-- First 20 landed lines by record_id, then batch_id.
SELECT * FROM supply_lots ORDER BY record_id, batch_id LIMIT 20
