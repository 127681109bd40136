-- Distinct landed lines, one per (record_id, batch_id).
SELECT DISTINCT ON (record_id, batch_id) * FROM supply_lots
