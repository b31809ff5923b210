SELECT input_table, product_id, location_id, period_dt FROM ${compared_days} WHERE missing
