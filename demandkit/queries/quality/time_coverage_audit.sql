WITH grains(grain) AS (VALUES ('product'), ('location'), ('product_location')),
sources AS (
    SELECT 'sell_out' AS name, product_id, location_id, period_dt AS first_dt, period_dt AS last_dt FROM sell_out
    UNION SELECT 'stock', product_id, location_id, period_dt, period_dt FROM stock
    UNION SELECT 'prices', product_id, location_id, period_start_dt, period_end_dt FROM prices
    UNION SELECT 'assort_matrix', product_id, location_id, start_dt, end_dt FROM assort_matrix
), spans AS (
    SELECT DISTINCT name, grain, first_dt, last_dt,
        CASE WHEN grain <> 'location' THEN product_id END AS product_id,
        CASE WHEN grain <> 'product' THEN location_id END AS location_id
    FROM sources, grains
), pairs(name, other) AS (
    VALUES ('sell_out', 'stock'), ('sell_out', 'prices'), ('sell_out', 'assort_matrix'),
        ('stock', 'sell_out'), ('stock', 'prices'), ('stock', 'assort_matrix'), ('prices', 'stock')
), days AS (
    SELECT DISTINCT name, other, grain, product_id, location_id, first_dt AS period_dt FROM spans JOIN pairs USING (name)
), judged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM spans s
        WHERE (s.name, s.grain, s.product_id, s.location_id, s.first_dt)
            IS NOT DISTINCT FROM (d.other, d.grain, d.product_id, d.location_id, d.period_dt)
          AND s.name IN ('sell_out', 'stock')
    ) AND NOT EXISTS (
        SELECT 1 FROM spans s
        WHERE (s.name, s.grain, s.product_id, s.location_id)
            IS NOT DISTINCT FROM (d.other, d.grain, d.product_id, d.location_id)
          AND s.name IN ('prices', 'assort_matrix')
          AND d.period_dt BETWEEN s.first_dt AND coalesce(s.last_dt, DATE '9999-12-31')
    ) AS missing
    FROM days d
)
SELECT name || ' && ' || other AS input_table, grain, product_id, location_id, period_dt,
    count(*) FILTER (missing) OVER pair / count(*) OVER pair * 100 AS missing_pct
FROM judged
WINDOW pair AS (PARTITION BY name, other, grain)
QUALIFY missing AND missing_pct > 2
