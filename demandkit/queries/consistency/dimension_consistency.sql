WITH mentions AS (
    SELECT name, 'product_dim' AS other, product_id AS member_id FROM ${fact_keys}
    UNION SELECT name, 'location_dim', location_id FROM ${fact_keys}
    UNION SELECT name, 'customer_dim', customer_id FROM ${fact_keys} WHERE name <> 'stock'
    UNION SELECT name, 'channel_dim', distr_channel_id FROM ${fact_keys} WHERE name <> 'stock'
    UNION SELECT 'product_dim', unnest(['sell_out', 'prices', 'stock']), product_id FROM product_dim
    UNION SELECT 'location_dim', unnest(['sell_out', 'prices', 'stock']), location_id FROM location_dim
    UNION SELECT 'customer_dim', unnest(['sell_out', 'prices']), customer_id FROM customer_dim
    UNION SELECT 'channel_dim', unnest(['sell_out', 'prices']), distr_channel_id FROM channel_dim
)
SELECT name || ' && ' || other AS input_table, member_id, 'cross_consistency' AS warning_type,
       'IDs from ' || name || ' not found in ' || other AS warning
FROM (FROM mentions EXCEPT SELECT other, name, member_id FROM mentions)
WHERE name NOT IN ('promos', 'assort_matrix')
