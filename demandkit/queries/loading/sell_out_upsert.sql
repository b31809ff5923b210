SELECT product_id, location_id, customer_id, distr_channel_id, period_dt, shipments_qty, shipments_amount, modified_dttm
FROM sell_out
WHERE list_count([product_id, location_id, customer_id, distr_channel_id]) = 4 AND period_dt IS NOT NULL
QUALIFY delete_flg IS DISTINCT FROM 1 AND row_number() OVER (
    PARTITION BY product_id, location_id, customer_id, distr_channel_id, period_dt
    ORDER BY modified_dttm DESC NULLS LAST, delete_flg IS DISTINCT FROM 1,
             shipments_qty DESC NULLS LAST, shipments_amount DESC NULLS LAST
) = 1
