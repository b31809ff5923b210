WITH numbered AS (
    SELECT *, period_dt - row_number() OVER (
        PARTITION BY input_table, product_id, location_id ORDER BY period_dt
    )::INT AS run
    FROM ${missing_periods} WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND period_dt IS NOT NULL
)
SELECT input_table, product_id, location_id, min(period_dt) AS first_dt, max(period_dt) AS last_dt,
       count(*)::INT AS run_days
FROM numbered GROUP BY input_table, product_id, location_id, run
