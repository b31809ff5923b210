WITH findings AS (
    SELECT * FROM ${dated_range_findings} WHERE input_table IN ('prices', 'promos')
    UNION ALL BY NAME
    SELECT * FROM ${union_findings} WHERE warning_type <> 'val_range'
)
SELECT product_id AS product_lvl_id, location_id AS location_lvl_id, customer_id AS customer_lvl_id,
       distr_channel_id AS distr_channel_lvl_id, levels.*,
       period_dt, input_column, input_table, input_value, warning_type, warning
FROM findings, ${leaf_levels} levels
