-- The fully keyed forecast rows inside the history, each with the shipments of its interval.
SELECT *, (
    SELECT coalesce(sum(shipments_qty), 0) FROM sell_out s JOIN product_dim p USING (product_id)
    WHERE shipments_qty > 0 AND p.product_lvl_id6 = f.product_lvl_id6 AND location_id = location_lvl_id8
      AND customer_id = customer_lvl_id6 AND distr_channel_id = distr_channel_lvl_id6
      AND s.period_dt BETWEEN f.period_dt AND f.period_end_dt
) AS actual
FROM forecast f
WHERE list_count([product_lvl_id6, location_lvl_id8, customer_lvl_id6, distr_channel_lvl_id6]) = 4
  AND DATE '2023-07-01' <= period_dt AND period_dt <= period_end_dt AND period_end_dt <= DATE '2024-06-30'
