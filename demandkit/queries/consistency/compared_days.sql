-- The distinct product-location days of sales and of stock, each with whether the other table lacks it.
WITH sold AS (SELECT product_id, location_id, period_dt FROM sell_out),
     stocked AS (SELECT product_id, location_id, period_dt FROM stock)
SELECT name || ' && ' || other AS input_table, * FROM (
    SELECT 'sell_out' AS name, 'stock' AS other, *, true AS missing FROM (FROM sold EXCEPT FROM stocked)
    UNION ALL SELECT 'sell_out', 'stock', *, false FROM (FROM sold INTERSECT FROM stocked)
    UNION ALL SELECT 'stock', 'sell_out', *, true FROM (FROM stocked EXCEPT FROM sold)
    UNION ALL SELECT 'stock', 'sell_out', *, false FROM (FROM stocked INTERSECT FROM sold)
)
