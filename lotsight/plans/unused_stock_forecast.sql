-- Stock expected to expire unused: every lot in order of expiry, used at the ward's past daily rate.
WITH RECURSIVE current_lots AS (
    SELECT * FROM supply_lots
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, batch_id DESC) = 1
), fact AS (
    SELECT *, CAST(date_diff('day', DATE '2025-06-01', CAST(received_date + shelf_life_days AS DATE)) AS INTEGER) AS h,
           dense_rank() OVER (ORDER BY hospital_name, ward, item_name) AS place
    FROM current_lots
    WHERE hospital_name IS NOT NULL AND ward IS NOT NULL AND supplier_name IS NOT NULL
      AND category IS NOT NULL AND item_name IS NOT NULL
), rate AS (
    SELECT place, SUM(CASE WHEN qty_remaining BETWEEN 0 AND qty_received THEN qty_received - qty_remaining ELSE 0 END) AS u,
           GREATEST(date_diff('day', MIN(received_date), DATE '2025-06-01'), 1) AS d
    FROM fact GROUP BY place
), stock AS (
    SELECT f.place, record_id, h, qty_remaining AS q, unit_cost_usd, CAST(u * h // d AS BIGINT) AS most,
           row_number() OVER (PARTITION BY f.place ORDER BY h, record_id) AS n
    FROM fact f JOIN rate r ON f.place = r.place WHERE h >= 0 AND qty_remaining > 0
), used AS (
    SELECT place, n, LEAST(q, most) AS units, LEAST(q, most) AS total FROM stock WHERE n = 1
    UNION ALL
    SELECT s.place, s.n, LEAST(s.q, s.most - p.total), p.total + LEAST(s.q, s.most - p.total)
    FROM used p JOIN stock s ON s.place = p.place AND s.n = p.n + 1
)
SELECT record_id, h AS days_left, q AS qty_remaining, CAST(q - units AS BIGINT) AS expected_unused,
       CAST(CAST(unit_cost_usd AS DECIMAL(18, 2)) * (q - units) AS DOUBLE) AS expected_waste_usd
FROM stock JOIN used USING (place, n)
