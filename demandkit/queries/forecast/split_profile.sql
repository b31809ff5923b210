WITH pieces AS (
    SELECT count(*) AS "D", count(DISTINCT (source_row, day - dayofweek(day)::INT)) AS "W",
           count(DISTINCT (source_row, date_trunc('week', day))) AS "W.2",
           count(DISTINCT (source_row, last_day(day))) AS "M"
    FROM ${forecast_days}
), totals AS (
    SELECT count(*) AS rows_in, count(*) FILTER (period_dt IS NULL OR period_end_dt IS NULL) AS undated_rows,
           count(*) FILTER (period_end_dt < period_dt) AS reversed_rows,
           min(period_dt) FILTER (period_dt <= period_end_dt) AS first_dt,
           max(period_end_dt) FILTER (period_dt <= period_end_dt) AS last_dt
    FROM forecast
)
SELECT *, rows_out / nullif(rows_in, 0) AS expansion_factor
FROM (FROM pieces UNPIVOT (rows_out FOR time_lvl IN ("D", "W", "W.2", "M"))), totals
