SELECT *, 'stock_qty' AS input_column, 'stock' AS input_table, 100000::DOUBLE AS input_value,
       'val_range' AS warning_type,
       printf('Value stock_qty=%.2f is above threshold 100000 in stock', stock_qty) AS warning
FROM stock WHERE stock_qty > 100000 AND NOT isnan(stock_qty)
