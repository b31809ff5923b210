WITH tuples AS (
    SELECT name, other, product_id, location_id,
           if('stock' IN (name, other), NULL, customer_id) AS customer_id,
           if('stock' IN (name, other), NULL, distr_channel_id) AS distr_channel_id,
           if('sell_out' IN (name, other) AND 'promos' IN (name, other), promo_id, NULL) AS promo_id
    FROM ${fact_keys}, (VALUES ('sell_out'), ('prices'), ('stock'), ('promos'), ('assort_matrix')) partners(other)
    WHERE name <> other
)
SELECT name || ' && ' || other AS input_table, * EXCLUDE (name, other), 'cross_consistency' AS warning_type,
       'IDs from ' || name || ' not found in ' || other AS warning
FROM (FROM tuples EXCEPT SELECT other, name, * EXCLUDE (name, other) FROM tuples)
