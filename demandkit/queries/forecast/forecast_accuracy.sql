SELECT segment_name, model, count(*) AS scored_rows, sum(actual) AS actual_qty, sum(abs(value - actual)) AS abs_error,
       abs_error / nullif(actual_qty, 0) AS wape
FROM (
    SELECT segment_name, actual, unnest(['vf', 'ml', 'hybrid']) AS model,
           unnest([vf_forecast_value, ml_forecast_value, hybrid_forecast_value]) AS value
    FROM ${scored_forecast}
)
WHERE value IS NOT NULL GROUP BY segment_name, model
