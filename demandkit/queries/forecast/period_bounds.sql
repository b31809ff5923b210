SELECT product_id, location_id, period_dt, stock_qty,
       date_trunc('week', period_dt + 1)::DATE - 1 AS w_start, w_start + 6 AS w_end,
       date_trunc('week', period_dt)::DATE AS w2_start, w2_start + 6 AS w2_end,
       date_trunc('week', period_dt + 2)::DATE - 2 AS w7_start, w7_start + 6 AS w7_end,
       date_trunc('month', period_dt)::DATE AS m_start, last_day(period_dt) AS m_end
FROM stock
