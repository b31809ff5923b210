SELECT * FROM (
    SELECT product_id, location_id, customer_id, distr_channel_id, period_dt, shipments_qty,
           list_count([product_id, location_id, customer_id, distr_channel_id]) < 4 OR period_dt IS NULL AS missing_key,
           (
               order_qty < 0 OR order_amount < 0 OR shipments_qty < 0 OR shipments_amount < 0 OR invoice_qty < 0
               OR invoice_amount < 0 OR returns_qty < 0 OR returns_amount < 0 OR cost < 0
           ) IS TRUE AS negative_value,
           (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_dim))
           OR (location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM location_dim))
           OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim))
           OR (distr_channel_id IS NOT NULL AND distr_channel_id NOT IN (SELECT distr_channel_id FROM channel_dim))
               AS unknown_member,
           NOT EXISTS (
               SELECT 1 FROM stock k
               WHERE (k.product_id, k.location_id, k.period_dt)
                   IS NOT DISTINCT FROM (s.product_id, s.location_id, s.period_dt)
           ) AS no_stock
    FROM sell_out s
)
WHERE missing_key OR negative_value OR unknown_member OR no_stock
