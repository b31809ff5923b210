SELECT product_id, location_id, customer_id, distr_channel_id, period_dt, modified_dttm, bad_value, input_column,
       'sell_out' AS input_table, 0::DOUBLE AS input_value, 'val_range' AS warning_type,
       printf('Value %s=%.2f is below threshold 0 in sell_out', input_column, bad_value) AS warning
FROM sell_out UNPIVOT (bad_value FOR input_column IN (
    order_qty, order_amount, shipments_qty, shipments_amount, invoice_qty, invoice_amount, returns_qty, returns_amount,
    cost
))
WHERE bad_value < 0
