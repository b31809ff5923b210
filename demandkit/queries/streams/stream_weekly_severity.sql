WITH weeks AS (
    SELECT input_table, date_trunc('week', period_dt)::DATE AS week_start, count(*) AS checked_rows,
           count(*) FILTER (quantity < 0) AS issues
    FROM (
        SELECT 'sell_out' AS input_table, period_dt, shipments_qty AS quantity FROM sell_out
        UNION ALL SELECT 'stock', period_dt, stock_qty FROM stock
    )
    WHERE period_dt IS NOT NULL GROUP BY ALL
)
SELECT weeks.*, severity FROM weeks LEFT JOIN ${severity_grades} ON issues BETWEEN fewest AND most
