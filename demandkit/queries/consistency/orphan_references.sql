WITH uses(input_table, input_column, target, orphan_id) AS (
    SELECT 'sell_out', 'location_to_id', 'location', location_to_id FROM sell_out
    UNION ALL SELECT 'forecast', 'location_lvl_id8', 'location', location_lvl_id8 FROM forecast
    UNION ALL SELECT 'forecast', 'customer_lvl_id6', 'customer', customer_lvl_id6 FROM forecast
    UNION ALL SELECT 'forecast', 'distr_channel_lvl_id6', 'channel', distr_channel_lvl_id6 FROM forecast
    UNION ALL SELECT 'product_life', 'product_successor_id', 'product', product_successor_id FROM product_life
    UNION ALL SELECT 'product_dim', 'parent_product_id', 'product', parent_product_id FROM product_dim
    UNION ALL SELECT 'product_life', 'location_lvl_id', 'location node', location_lvl_id FROM product_life
), known(target, orphan_id) AS (
    SELECT 'location', location_id FROM location_dim
    UNION SELECT 'customer', customer_id FROM customer_dim
    UNION SELECT 'channel', distr_channel_id FROM channel_dim
    UNION SELECT 'product', product_id FROM product_dim
    UNION
    SELECT 'location node',
           unnest(list_value(location_id, *COLUMNS('location_lvl_id')))
    FROM location_dim
)
SELECT input_table, input_column, orphan_id, count(*) AS row_count
FROM uses ANTI JOIN known USING (target, orphan_id) WHERE orphan_id IS NOT NULL GROUP BY ALL
