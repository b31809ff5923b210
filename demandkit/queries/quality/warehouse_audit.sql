WITH spans AS (
    SELECT 'prices' AS other, product_id, location_id, period_start_dt AS first_dt, period_end_dt AS last_dt FROM prices
    UNION ALL
    SELECT 'assort_matrix', product_id, location_id, start_dt, end_dt FROM assort_matrix
), days AS (
    SELECT name, other, product_id, location_id, period_dt, missing FROM ${compared_days}
    UNION ALL
    SELECT d.name, o.other, d.product_id, d.location_id, d.period_dt, NOT EXISTS (
        SELECT 1 FROM spans s
        WHERE s.other = o.other
          AND s.product_id IS NOT DISTINCT FROM d.product_id AND s.location_id IS NOT DISTINCT FROM d.location_id
          AND s.first_dt <= d.period_dt AND (s.last_dt IS NULL OR d.period_dt <= s.last_dt)
    )
    FROM ${compared_days} d, (VALUES ('prices'), ('assort_matrix')) o(other)
), shares AS (
    SELECT name, other, count(*) FILTER (missing) AS absent, absent / count(*) * 100 AS pct
    FROM days GROUP BY name, other
), findings AS (
    SELECT * FROM ${dated_range_findings}
    UNION ALL BY NAME
    SELECT * FROM ${cross_consistency} WHERE input_table NOT LIKE '%promos%' AND input_table NOT LIKE '%assort_matrix%'
    UNION ALL BY NAME
    SELECT input_table, warning_type, warning,
           if(input_table LIKE '%product_dim%', member_id, NULL) AS product_id,
           if(input_table LIKE '%location_dim%', member_id, NULL) AS location_id,
           if(input_table LIKE '%customer_dim%', member_id, NULL) AS customer_id,
           if(input_table LIKE '%channel_dim%', member_id, NULL) AS distr_channel_id
    FROM ${dimension_consistency}
    UNION ALL BY NAME
    SELECT product_id, location_id, period_dt, name || ' && ' || other AS input_table, 2::DOUBLE AS input_value,
           'time_cross_consistency' AS warning_type,
           printf('%d records (%.1f%%) from %s missing in %s', absent, pct, name, other) AS warning
    FROM days JOIN shares USING (name, other) WHERE missing AND pct > 2
)
SELECT product_id AS product_lvl_id, location_id AS location_lvl_id, customer_id AS customer_lvl_id,
       distr_channel_id AS distr_channel_lvl_id, levels.*,
       period_dt, input_column, input_table, input_value, warning_type, warning
FROM findings, ${leaf_levels} levels
