SELECT warning_type, input_table, product_id, location_id, customer_id, distr_channel_id, promo_id, period_dt,
       price, promo_price, nullif(promo_mechanics, '') AS promo_mechanics, warning
FROM ${union_findings}
