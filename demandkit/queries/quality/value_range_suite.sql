WITH entries AS (
    SELECT *, 'promos' AS input_table, 'promo_price' AS input_column, promo_price AS value FROM promos
    UNION ALL BY NAME SELECT *, 'prices' AS input_table, 'price' AS input_column, price AS value FROM prices
    UNION ALL BY NAME
    SELECT *, 'sell_out' AS input_table, 'shipments_qty' AS input_column, shipments_qty AS value FROM sell_out
    UNION ALL BY NAME
    SELECT *, 'sell_out' AS input_table, 'invoice_amount' AS input_column, invoice_amount AS value FROM sell_out
    UNION ALL BY NAME SELECT *, 'stock' AS input_table, 'stock_qty' AS input_column, stock_qty AS value FROM stock
)
SELECT * EXCLUDE (value), 0::DOUBLE AS input_value, 'val_range' AS warning_type,
       printf('Value %s=%.2f is below threshold 0 in %s', input_column, value, input_table) AS warning
FROM entries WHERE value < 0
