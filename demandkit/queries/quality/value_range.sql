SELECT *, 'shipments_qty' AS input_column, 'sell_out' AS input_table, 0::DOUBLE AS input_value,
       'val_range' AS warning_type,
       printf('Value shipments_qty=%.2f is below threshold 0 in sell_out', shipments_qty) AS warning
FROM sell_out WHERE shipments_qty < 0
