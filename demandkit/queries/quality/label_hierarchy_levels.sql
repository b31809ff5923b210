SELECT * EXCLUDE (product_id, location_id, customer_id, distr_channel_id),
       product_id AS product_lvl_id8, location_id AS location_lvl_id6,
       customer_id AS customer_lvl_id6, distr_channel_id AS distr_channel_lvl_id2
FROM ${union_findings}, ${leaf_levels}
