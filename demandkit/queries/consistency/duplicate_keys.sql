SELECT 'sell_out' AS input_table, product_id, location_id, customer_id, distr_channel_id, period_dt,
       count(*) AS row_count, count(DISTINCT s) AS distinct_rows, count(DISTINCT [shipments_qty]) AS distinct_quantities
FROM sell_out s GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'stock', product_id, location_id, NULL, NULL, period_dt, count(*), count(DISTINCT s), count(DISTINCT [stock_qty])
FROM stock s GROUP BY ALL HAVING count(*) > 1
