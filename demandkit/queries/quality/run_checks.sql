SELECT product_lvl_id8, location_lvl_id6, customer_lvl_id6, distr_channel_lvl_id2,
       product_lvl, location_lvl, customer_lvl, distr_channel_lvl,
       period_dt, input_column, input_table, input_value, warning_type, warning
FROM ${label_hierarchy_levels}
