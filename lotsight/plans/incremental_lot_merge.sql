-- Current-lots table after merging every landed file: the newest line per record_id.
SELECT * FROM supply_lots
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
