SELECT product_id, location_id, period_dt, count(*) AS sale_rows
FROM sell_out s ANTI JOIN stock k
    ON (k.product_id, k.location_id, k.period_dt) IS NOT DISTINCT FROM (s.product_id, s.location_id, s.period_dt)
GROUP BY ALL
