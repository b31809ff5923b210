WITH paths(dimension, nodes) AS (
    SELECT 'product', list_value(*COLUMNS('product_lvl_id')) FROM product_dim
    UNION ALL SELECT 'location', list_value(*COLUMNS('location_lvl_id')) FROM location_dim
    UNION ALL SELECT 'customer', list_value(*COLUMNS('customer_lvl_id')) FROM customer_dim
), filed AS (
    SELECT dimension, lvl::INT AS lvl, nodes[lvl] AS node_id, nodes[lvl - 1] AS parent_id, count(*) AS leaves
    FROM paths, range(2, 8) levels(lvl) WHERE node_id IS NOT NULL AND parent_id IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY dimension, lvl, node_id) AS parents FROM filed QUALIFY parents > 1
