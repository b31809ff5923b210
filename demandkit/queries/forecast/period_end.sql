SELECT product_id, location_id, period_dt, stock_qty, w2_end AS period_end FROM ${period_bounds}
