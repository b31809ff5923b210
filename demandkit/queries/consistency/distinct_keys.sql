SELECT product_id, location_id, bool_or(name = 'sell_out') AS in_sell_out, bool_or(name = 'stock') AS in_stock,
       bool_or(name = 'prices') AS in_prices, bool_or(name = 'promos') AS in_promos,
       bool_or(name = 'assort_matrix') AS in_assort_matrix
FROM ${fact_keys} GROUP BY ALL
