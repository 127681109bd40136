-- One alert per distinct landed line 0 to 10 days from expiry as landed.
SELECT DISTINCT ON (record_id, batch_id) record_id, batch_id, hospital_name, ward, item_name, days_until_expiry, loaded_at
FROM supply_lots WHERE days_until_expiry BETWEEN 0 AND 10
