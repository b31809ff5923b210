WITH days AS ${compared_days}, shares AS (
    SELECT input_table, count(*) FILTER (missing) AS absent, absent / count(*) * 100 AS pct
    FROM days GROUP BY input_table
)
SELECT input_table, product_id, location_id, period_dt, 2::DOUBLE AS input_value,
       'time_cross_consistency' AS warning_type,
       printf('%d records (%.1f%%) from %s missing in %s', absent, pct, name, other) AS warning
FROM days JOIN shares USING (input_table) WHERE missing AND pct > 2
