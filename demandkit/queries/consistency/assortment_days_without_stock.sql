WITH listed AS (
    SELECT DISTINCT product_id, location_id, day::DATE AS period_dt
    FROM assort_matrix, generate_series(DATE '2023-07-01', DATE '2024-06-30', INTERVAL 1 DAY) history(day)
    WHERE lower(trim(status, ' ')) = 'active' AND product_id IS NOT NULL AND location_id IS NOT NULL
      AND start_dt <= day AND (end_dt IS NULL OR day <= end_dt)
)
SELECT product_id, location_id, count(*) AS listed_days, count(*) - count(stocked) AS missing_days,
       min(period_dt) FILTER (stocked IS NULL) AS first_missing_dt
FROM listed LEFT JOIN (SELECT DISTINCT product_id, location_id, period_dt, true AS stocked FROM stock)
    USING (product_id, location_id, period_dt)
GROUP BY ALL
