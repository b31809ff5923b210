SELECT s.promo_id, s.product_id, s.location_id, s.customer_id, s.distr_channel_id, s.period_dt,
       if(count(p.promo_id) = 0, 'unknown_promo', 'outside_period') AS problem
FROM sell_out s LEFT JOIN ${read_typed_table} p
    ON (s.promo_id, s.product_id, s.location_id, s.customer_id, s.distr_channel_id)
        IS NOT DISTINCT FROM (p.promo_id, p.product_id, p.location_id, p.customer_id, p.distr_channel_id)
WHERE s.promo_id IS NOT NULL AND s.period_dt IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (s.period_dt BETWEEN p.period_start_dt AND p.period_end_dt) = 0
