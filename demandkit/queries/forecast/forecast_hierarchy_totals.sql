SELECT lvl::INT AS location_lvl,
       [location_lvl_id1, location_lvl_id2, location_lvl_id3, location_lvl_id4, location_lvl_id5, location_id][lvl]
           AS location_lvl_id,
       date_trunc('month', period_dt)::DATE AS month_start, sum(vf_forecast_value) AS vf_forecast_value,
       sum(ml_forecast_value) AS ml_forecast_value, sum(hybrid_forecast_value) AS hybrid_forecast_value
FROM ${disaccumulate_monthly} LEFT JOIN location_dim ON location_id = location_lvl_id8, range(1, 7) levels(lvl)
GROUP BY ALL
