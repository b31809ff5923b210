SELECT row_number() OVER (
           ORDER BY product_lvl_id6, location_lvl_id8, customer_lvl_id6, distr_channel_lvl_id6,
                    segment_name, demand_type, assortment_type, period_dt, period_end_dt, hybrid_forecast_value
       ) AS place,
       * EXCLUDE (vf_forecast_value, ml_forecast_value)
FROM ${disaccumulate}
