SELECT input_table, date_trunc('week', period_dt)::DATE AS week_start, count(*) AS total_keys,
       count(*) FILTER (missing) AS missing_keys, missing_keys / total_keys * 100 AS missing_pct,
       missing_pct > 2 AS over_threshold
FROM ${compared_days} GROUP BY 1, 2
