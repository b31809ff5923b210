WITH ranges AS (
    SELECT * REPLACE (
               period_start_dt::VARCHAR AS period_start_dt, period_end_dt::VARCHAR AS period_end_dt,
               modified_dttm::VARCHAR AS modified_dttm
           ),
           'price' AS input_column, 'prices' AS input_table
    FROM prices WHERE price < 0
    UNION ALL BY NAME
    SELECT *, 'promo_price' AS input_column, 'promos' AS input_table FROM promos WHERE promo_price < 0
)
SELECT *, 0::DOUBLE AS input_value, 'val_range' AS warning_type,
       printf('Value %s=%.2f is below threshold 0 in %s', input_column, coalesce(price, promo_price), input_table)
           AS warning
FROM ranges
UNION ALL BY NAME
SELECT * FROM ${cross_consistency} WHERE input_table NOT LIKE '%promos%' AND input_table NOT LIKE '%assort_matrix%'
UNION ALL BY NAME
SELECT * FROM ${time_cross_consistency}
