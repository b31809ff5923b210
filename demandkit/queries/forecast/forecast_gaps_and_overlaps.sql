WITH depths AS (
    SELECT [product_lvl_id6, location_lvl_id8, customer_lvl_id6, distr_channel_lvl_id6] AS ids, day, count(*) AS depth
    FROM ${forecast_days} GROUP BY ALL
), runs AS (
    SELECT ids, day + 1 AS first_dt, lead(day) OVER (PARTITION BY ids ORDER BY day) - 1 AS last_dt,
           'gap' AS kind, 0 AS max_depth
    FROM depths QUALIFY first_dt <= last_dt
    UNION ALL
    SELECT ids, min(day), max(day), 'overlap', max(depth)
    FROM (SELECT *, day - row_number() OVER (PARTITION BY ids ORDER BY day)::INT AS run FROM depths WHERE depth > 1)
    GROUP BY ids, run
)
SELECT ids[1] AS product_lvl_id6, ids[2] AS location_lvl_id8, ids[3] AS customer_lvl_id6,
       ids[4] AS distr_channel_lvl_id6, first_dt, last_dt, kind, max_depth
FROM runs
