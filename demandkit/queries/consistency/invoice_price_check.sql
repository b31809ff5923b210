WITH in_force AS (
    SELECT product_id, location_id, customer_id, distr_channel_id, period_dt,
           first(price ORDER BY period_start_dt DESC, price) AS price
    FROM sell_out JOIN prices USING (product_id, location_id, customer_id, distr_channel_id)
    WHERE price > 0 AND period_start_dt <= period_dt AND (period_end_dt IS NULL OR period_dt <= period_end_dt)
    GROUP BY ALL
)
SELECT product_id, location_id, customer_id, distr_channel_id, period_dt, invoice_qty, invoice_amount, price,
       invoice_qty * price AS expected_amount
FROM sell_out JOIN in_force USING (product_id, location_id, customer_id, distr_channel_id, period_dt)
WHERE invoice_qty > 0 AND abs(invoice_amount - expected_amount) > 0.05::DOUBLE * expected_amount
