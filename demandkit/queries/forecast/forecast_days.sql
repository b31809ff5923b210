-- Every valid forecast row once for each of its days.
SELECT * EXCLUDE (period_dt, period_end_dt), period_end_dt - period_dt + 1 AS days,
       period_dt + unnest(range(period_end_dt - period_dt + 1))::INT AS day
FROM (SELECT row_number() OVER () AS source_row, * FROM forecast WHERE period_dt <= period_end_dt)
