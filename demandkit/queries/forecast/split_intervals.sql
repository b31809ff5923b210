WITH days AS (
    SELECT *, period_start_dt + unnest(range(least(period_end_dt, DATE '2024-12-31') - period_start_dt + 1))::INT AS day
    FROM (SELECT row_number() OVER () AS source_row, * EXCLUDE (modified_dttm, delete_flg) FROM prices)
)
SELECT * EXCLUDE (source_row, sunday) FROM (
    SELECT * EXCLUDE (day), day - dayofweek(day)::INT AS sunday,
           min(day) AS out_period_dt, max(day) AS out_period_end_dt
    FROM days GROUP BY ALL
)
