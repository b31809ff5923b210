WITH all_rows AS (
    SELECT 'sell_out' AS input_table, COLUMNS('_qty|_amount|cost') FROM sell_out
    UNION ALL BY NAME SELECT 'stock' AS input_table, stock_qty FROM stock
    UNION ALL BY NAME SELECT 'prices' AS input_table, price FROM prices
    UNION ALL BY NAME SELECT 'promos' AS input_table, promo_price FROM promos
    UNION ALL BY NAME SELECT 'forecast' AS input_table, COLUMNS('_forecast_value') FROM forecast
), cells AS (
    SELECT *, true AS present FROM all_rows UNPIVOT INCLUDE NULLS (value FOR input_column IN (* EXCLUDE (input_table)))
), fields(input_table, input_column, column_type) AS (
    SELECT 'sell_out', column_name, column_type FROM (DESCRIBE sell_out)
    UNION ALL SELECT 'stock', column_name, column_type FROM (DESCRIBE stock)
    UNION ALL SELECT 'prices', column_name, column_type FROM (DESCRIBE prices)
    UNION ALL SELECT 'promos', column_name, column_type FROM (DESCRIBE promos)
    UNION ALL SELECT 'forecast', column_name, column_type FROM (DESCRIBE forecast)
)
SELECT input_table, input_column, count(present) AS row_count, count(present) - count(value) AS null_count,
       count(*) FILTER (value < 0) AS negative_count, count(*) FILTER (value = 0) AS zero_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM fields LEFT JOIN cells USING (input_table, input_column) WHERE column_type = 'DOUBLE' GROUP BY ALL
