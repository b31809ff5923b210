SELECT (SELECT count(*) + 1 FROM (DESCRIBE product_dim) WHERE column_name LIKE '%lvl_id%')::INT AS product_lvl,
       (SELECT count(*) + 1 FROM (DESCRIBE location_dim) WHERE column_name LIKE '%lvl_id%')::INT AS location_lvl,
       (SELECT count(*) + 1 FROM (DESCRIBE customer_dim) WHERE column_name LIKE '%lvl_id%')::INT AS customer_lvl,
       (SELECT count(*) + 1 FROM (DESCRIBE channel_dim) WHERE column_name LIKE '%lvl_id%')::INT AS distr_channel_lvl
