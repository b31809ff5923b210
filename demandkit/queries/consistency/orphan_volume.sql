WITH judged AS (
    SELECT date_trunc('month', period_dt)::DATE AS month_start, shipments_qty,
           EXISTS (SELECT 1 FROM product_dim d WHERE d.product_id = s.product_id) AS product_dim,
           EXISTS (SELECT 1 FROM location_dim d WHERE d.location_id = s.location_id) AS location_dim,
           EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = s.customer_id) AS customer_dim,
           EXISTS (SELECT 1 FROM channel_dim d WHERE d.distr_channel_id = s.distr_channel_id) AS channel_dim,
           EXISTS (
               SELECT 1 FROM stock o
               WHERE (o.product_id, o.location_id) IS NOT DISTINCT FROM (s.product_id, s.location_id)
           ) AS stock,
           EXISTS (
               SELECT 1 FROM prices o
               WHERE (o.product_id, o.location_id, o.customer_id, o.distr_channel_id)
                   IS NOT DISTINCT FROM (s.product_id, s.location_id, s.customer_id, s.distr_channel_id)
           ) AS prices
    FROM sell_out s
)
SELECT other_table, month_start, count(*) AS total_rows, count(*) FILTER (NOT known) AS orphan_rows,
       coalesce(sum(abs(shipments_qty)) FILTER (NOT known), 0) AS orphan_qty
FROM judged UNPIVOT (known FOR other_table IN (product_dim, location_dim, customer_dim, channel_dim, stock, prices))
GROUP BY ALL
