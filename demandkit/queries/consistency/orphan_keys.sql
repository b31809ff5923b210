SELECT product_id, location_id, customer_id, distr_channel_id FROM sell_out
EXCEPT
SELECT product_id, location_id, customer_id, distr_channel_id FROM prices
