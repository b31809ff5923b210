WITH sales AS (
    SELECT row_number() OVER () AS sale, product_id, location_id, period_dt,
           [location_id, location_lvl_id1, location_lvl_id2, location_lvl_id3, location_lvl_id4, location_lvl_id5]
               AS locations,
           [customer_id, customer_lvl_id1, customer_lvl_id2, customer_lvl_id3, customer_lvl_id4, customer_lvl_id5]
               AS customers,
           [distr_channel_id, distr_channel_lvl_id1] AS channels
    FROM sell_out LEFT JOIN location_dim USING (location_id) LEFT JOIN customer_dim USING (customer_id)
        LEFT JOIN channel_dim USING (distr_channel_id)
)
SELECT product_id, location_id, lower(trim(period_type, ' ')) AS period_type, count(DISTINCT sale) AS sale_rows,
       min(period_dt) AS first_dt, max(period_dt) AS last_dt
FROM sales JOIN product_life USING (product_id)
WHERE lower(trim(period_type, ' ')) IN ('blocked', 'end-of-life')
  AND period_start_dt <= period_dt AND (period_end_dt IS NULL OR period_dt <= period_end_dt)
  AND (location_lvl_id IS NULL OR list_contains(locations, location_lvl_id))
  AND (customer_lvl_id IS NULL OR list_contains(customers, customer_lvl_id))
  AND (distr_channel_lvl_id IS NULL OR list_contains(channels, distr_channel_lvl_id))
GROUP BY 1, 2, 3
