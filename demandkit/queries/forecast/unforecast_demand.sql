SELECT product_lvl_id6, location_id, customer_id, distr_channel_id, count(DISTINCT period_dt) AS uncovered_days,
       count(*) AS uncovered_rows, min(period_dt) AS first_dt, max(period_dt) AS last_dt
FROM sell_out s JOIN product_dim p USING (product_id)
WHERE list_count([product_lvl_id6, location_id, customer_id, distr_channel_id]) = 4 AND period_dt IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM forecast f
      WHERE f.product_lvl_id6 = p.product_lvl_id6 AND location_lvl_id8 = location_id AND customer_lvl_id6 = customer_id
        AND distr_channel_lvl_id6 = distr_channel_id AND s.period_dt BETWEEN f.period_dt AND f.period_end_dt
  )
GROUP BY ALL
