SELECT 'prices && stock' AS input_table, * FROM (
    SELECT product_id, location_id, period_start_dt AS period_dt FROM prices
    EXCEPT SELECT product_id, location_id, period_dt FROM stock
)
UNION ALL
SELECT 'assort_matrix && stock', * FROM (
    SELECT product_id, location_id, start_dt FROM assort_matrix
    EXCEPT SELECT product_id, location_id, period_dt FROM stock
)
