SELECT product_id, location_id, period_dt, stock_qty, w2_start AS period_start FROM ${period_bounds}
