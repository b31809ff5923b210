SELECT unnest(['product', 'location', 'customer', 'distr_channel']) AS dimension,
       unnest([product_id, location_id, customer_id, distr_channel_id]) AS member_id, period_dt
FROM sell_out
