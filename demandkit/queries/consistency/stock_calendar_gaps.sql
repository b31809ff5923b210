SELECT product_id, location_id, period_dt + 1 AS first_dt,
       lead(period_dt) OVER (PARTITION BY product_id, location_id ORDER BY period_dt) - 1 AS last_dt,
       (last_dt - period_dt)::INT AS gap_days
FROM (SELECT DISTINCT product_id, location_id, period_dt FROM stock)
WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND period_dt IS NOT NULL
QUALIFY gap_days > 0
