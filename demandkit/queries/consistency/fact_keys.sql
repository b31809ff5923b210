-- The distinct ids of each fact table.
SELECT 'sell_out' AS name, product_id, location_id, customer_id, distr_channel_id, promo_id FROM sell_out
UNION SELECT 'promos', product_id, location_id, customer_id, distr_channel_id, promo_id FROM promos
UNION SELECT 'prices', product_id, location_id, customer_id, distr_channel_id, NULL FROM prices
UNION SELECT 'assort_matrix', product_id, location_id, customer_id, distr_channel_id, NULL FROM assort_matrix
UNION SELECT 'stock', product_id, location_id, NULL, NULL, NULL FROM stock
