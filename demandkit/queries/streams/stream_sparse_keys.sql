SELECT product_id, location_id, count(DISTINCT period_dt)::INT AS period_count,
       min(period_dt) AS first_dt, max(period_dt) AS last_dt
FROM sell_out WHERE product_id IS NOT NULL AND location_id IS NOT NULL GROUP BY ALL HAVING period_count <= 2
