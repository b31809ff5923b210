SELECT product_lvl_id6, date_trunc('week', period_dt)::DATE AS week_start, count(*) AS piece_rows,
       sum(vf_forecast_value) AS vf_forecast_value, sum(ml_forecast_value) AS ml_forecast_value,
       sum(hybrid_forecast_value) AS hybrid_forecast_value
FROM ${disaccumulate} GROUP BY ALL
