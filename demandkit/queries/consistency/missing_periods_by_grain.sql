WITH days AS (
    SELECT name, other, grain, if(grain = 'location', NULL, product_id) AS product_id,
           if(grain = 'product', NULL, location_id) AS location_id, period_dt
    FROM ${compared_days}, (VALUES ('product'), ('location'), ('product_location')) grains(grain)
)
SELECT name || ' && ' || other AS input_table, grain, product_id, location_id, period_dt
FROM (FROM days EXCEPT SELECT other, name, grain, product_id, location_id, period_dt FROM days)
