WITH planned AS (
    SELECT product_lvl_id6, location_lvl_id8 AS location_id, date_trunc('week', period_dt)::DATE AS week_start,
           sum(hybrid_forecast_value) AS forecast_qty
    FROM ${disaccumulate} GROUP BY ALL
), shipped AS (
    SELECT product_lvl_id6, location_id, date_trunc('week', period_dt)::DATE AS week_start,
           sum(shipments_qty) AS actual_qty
    FROM sell_out JOIN product_dim USING (product_id) GROUP BY ALL
)
SELECT * FROM planned FULL JOIN shipped USING (product_lvl_id6, location_id, week_start)
WHERE product_lvl_id6 IS NOT NULL AND location_id IS NOT NULL AND week_start IS NOT NULL
