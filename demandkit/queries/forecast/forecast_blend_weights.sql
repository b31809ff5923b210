WITH training AS (
    SELECT segment_name, actual, vf_forecast_value AS v, ml_forecast_value AS m, hybrid_forecast_value AS h
    FROM ${scored_forecast} WHERE v IS NOT NULL AND m IS NOT NULL AND h IS NOT NULL
), sums AS (
    SELECT *, sum(v * v) OVER segment AS vv, sum(v * m) OVER segment AS vm, sum(m * m) OVER segment AS mm,
           sum(v * actual) OVER segment AS va, sum(m * actual) OVER segment AS ma
    FROM training WINDOW segment AS (PARTITION BY segment_name)
), fitted AS (
    SELECT *, if(vm * vm >= 0.999999 * vv * mm, NULL, (va - ma * vm / mm) / (vv - vm * vm / mm)) AS x,
           (ma - x * vm) / mm AS y
    FROM sums
)
SELECT segment_name, count(*) AS train_rows, min(x) AS vf_weight, min(y) AS ml_weight,
       sqrt(avg((actual - x * v - y * m) ** 2)) AS blend_rmse, sqrt(avg((actual - h) ** 2)) AS hybrid_rmse
FROM fitted GROUP BY segment_name HAVING count(*) >= 30
