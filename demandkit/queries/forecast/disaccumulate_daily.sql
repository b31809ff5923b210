SELECT product_lvl_id6, location_lvl_id8, customer_lvl_id6, distr_channel_lvl_id6,
       day AS period_dt, day AS period_end_dt,
       segment_name, vf_forecast_value / days AS vf_forecast_value, demand_type, assortment_type,
       ml_forecast_value / days AS ml_forecast_value, hybrid_forecast_value / days AS hybrid_forecast_value
FROM ${forecast_days}
