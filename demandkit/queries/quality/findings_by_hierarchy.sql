SELECT lvl::INT AS product_lvl,
       [product_lvl_id1, product_lvl_id2, product_lvl_id3, product_lvl_id4, product_lvl_id5, product_lvl_id6,
        product_lvl_id7, p.product_id][lvl] AS product_lvl_id,
       warning_type, count(*) AS issues
FROM ${union_findings} f LEFT JOIN product_dim p ON f.product_id = p.product_id, range(1, 9) levels(lvl)
GROUP BY ALL
