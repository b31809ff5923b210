SELECT row_number() OVER (
           ORDER BY warning_type <> 'val_range', warning_type,
                    input_table, product_id, location_id, customer_id, distr_channel_id, period_dt, warning
       )::INT AS place,
       warning_type, input_table, product_id, location_id, customer_id, distr_channel_id, period_dt, warning
FROM ${union_findings} QUALIFY place <= 10
