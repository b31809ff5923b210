-- The negative values that the standard report can show, each with its date or start date.
WITH negatives AS (
    SELECT product_id, location_id, customer_id, distr_channel_id, period_start_dt AS period_dt,
           'price' AS input_column, 'prices' AS input_table, price AS value
    FROM prices
    UNION ALL
    SELECT product_id, location_id, customer_id, distr_channel_id, period_start_dt, 'promo_price', 'promos', promo_price
    FROM ${read_typed_table}
    UNION ALL
    SELECT product_id, location_id, customer_id, distr_channel_id, period_dt, 'shipments_qty', 'sell_out', shipments_qty
    FROM sell_out
    UNION ALL
    SELECT product_id, location_id, NULL, NULL, period_dt, 'stock_qty', 'stock', stock_qty FROM stock
)
SELECT * EXCLUDE (value), 0::DOUBLE AS input_value, 'val_range' AS warning_type,
       printf('Value %s=%.2f is below threshold 0 in %s', input_column, value, input_table) AS warning
FROM negatives WHERE value < 0
