SELECT * EXCLUDE (source_row, days, piece_days) REPLACE (
           if(piece_days = days, vf_forecast_value, vf_forecast_value * piece_days / days) AS vf_forecast_value,
           if(piece_days = days, ml_forecast_value, ml_forecast_value * piece_days / days) AS ml_forecast_value,
           if(piece_days = days, hybrid_forecast_value, hybrid_forecast_value * piece_days / days)
               AS hybrid_forecast_value
       )
FROM (
    SELECT * EXCLUDE (day), min(day) AS period_dt, max(day) AS period_end_dt, count(*) AS piece_days
    FROM ${forecast_days} WHERE day BETWEEN DATE '2024-05-13' AND DATE '2024-08-11' GROUP BY ALL
)
