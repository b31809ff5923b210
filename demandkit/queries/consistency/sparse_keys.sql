SELECT name AS input_table, product_id, location_id, 2::DOUBLE AS input_value, 'time_cross_consistency' AS warning_type,
       'ID appears in 2 or fewer time periods in ' || name AS warning
FROM ${compared_days} WHERE product_id IS NOT NULL AND location_id IS NOT NULL
GROUP BY name, product_id, location_id HAVING count(period_dt) <= 2
