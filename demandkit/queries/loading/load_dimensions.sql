WITH stamps AS ${stamp_texts}, levels AS ${leaf_levels},
members(dimension, member_id, member_lvl, parent_id, member_nm, opened, closed, modified, delete_flg) AS (
    SELECT 'product', product_id, product_lvl, product_lvl_id7, product_nm, NULL, NULL, modified_dttm, delete_flg
    FROM product_dim, levels
    UNION ALL
    SELECT 'location', location_id, location_lvl, location_lvl_id5, location_nm,
           open_dttm, close_dttm, modified_dttm, delete_flg
    FROM location_dim, levels
    UNION ALL
    SELECT 'customer', customer_id, customer_lvl, customer_lvl_id5, customer_nm,
           open_dttm, close_dttm, modified_dttm, delete_flg
    FROM customer_dim, levels
    UNION ALL
    SELECT 'distr_channel', distr_channel_id, distr_channel_lvl, distr_channel_lvl_id1, distr_channel_nm,
           open_dttm, close_dttm, modified_dttm, delete_flg
    FROM channel_dim, levels
)
SELECT dimension, member_id, member_lvl, parent_id, member_nm, o.stamp AS open_dttm,
       if(year(c.stamp) = 5999, NULL, c.stamp) AS close_dttm, m.stamp AS modified_dttm, delete_flg,
       (
           (trim(opened, ' ') <> '' AND o.stamp IS NULL) OR (trim(closed, ' ') <> '' AND c.stamp IS NULL)
           OR (trim(modified, ' ') <> '' AND m.stamp IS NULL)
       ) IS TRUE AS bad_stamp
FROM members
LEFT JOIN stamps o ON opened = o.text LEFT JOIN stamps c ON closed = c.text LEFT JOIN stamps m ON modified = m.text
