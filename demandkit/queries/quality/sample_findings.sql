SELECT warning_type,
       row_number() OVER (
           PARTITION BY warning_type
           ORDER BY input_table, product_id, location_id, customer_id, distr_channel_id, period_dt, warning
       )::INT AS place,
       input_table, product_id, location_id, customer_id, distr_channel_id, period_dt, warning
FROM ${union_findings} QUALIFY place <= 3
