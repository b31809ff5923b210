WITH spans AS (
    SELECT 'prices' AS other, product_id, location_id, customer_id, distr_channel_id,
           period_start_dt AS first_dt, period_end_dt AS last_dt
    FROM prices
    UNION
    SELECT 'assort_matrix', product_id, location_id, customer_id, distr_channel_id, start_dt, end_dt FROM assort_matrix
), keyed_spans AS (
    SELECT 'sell_out' AS name, * FROM spans
    UNION SELECT 'stock', other, product_id, location_id, NULL, NULL, first_dt, last_dt FROM spans
), days AS (
    SELECT 'sell_out' AS name, product_id, location_id, customer_id, distr_channel_id, period_dt FROM sell_out
    UNION SELECT 'stock', product_id, location_id, NULL, NULL, period_dt FROM stock
)
SELECT d.name || ' && ' || o.other AS input_table, d.* EXCLUDE (name)
FROM days d, (VALUES ('prices'), ('assort_matrix')) o(other)
WHERE NOT EXISTS (
    SELECT 1 FROM keyed_spans s
    WHERE (s.name, s.other, s.product_id, s.location_id, s.customer_id, s.distr_channel_id)
              IS NOT DISTINCT FROM (d.name, o.other, d.product_id, d.location_id, d.customer_id, d.distr_channel_id)
      AND s.first_dt <= d.period_dt AND (s.last_dt IS NULL OR d.period_dt <= s.last_dt)
)
