WITH levels(time_lvl, weekday) AS (
    VALUES ('D', NULL), ('M', NULL) UNION ALL SELECT 'W.' || range, range FROM range(1, 8)
)
SELECT time_lvl,
       count(*) FILTER (CASE time_lvl
           WHEN 'D' THEN period_dt <> period_end_dt
           WHEN 'M' THEN last_day(period_dt) <> last_day(period_end_dt)
           ELSE period_dt - ((dayofweek(period_dt) + 8 - weekday) % 7)::INT
               <> period_end_dt - ((dayofweek(period_end_dt) + 8 - weekday) % 7)::INT
       END) AS crossing_rows,
       crossing_rows = 0 AS delivered
FROM levels LEFT JOIN forecast ON true GROUP BY time_lvl
