SELECT input_table, product_id, location_id, count(*) AS periods, count(*) FILTER (missing) AS missing_periods,
       missing_periods / periods * 100 AS missing_pct
FROM ${compared_days} GROUP BY 1, 2, 3 HAVING missing_pct > 2
