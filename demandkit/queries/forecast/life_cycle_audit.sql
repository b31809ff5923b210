WITH lives AS (
    SELECT 'product' AS dimension, * RENAME (product_id AS member_id, product_successor_id AS successor_id)
    FROM product_life
    UNION ALL BY NAME
    SELECT 'location' AS dimension, * RENAME (location_id AS member_id, location_successor_id AS successor_id)
    FROM location_life
    UNION ALL BY NAME
    SELECT 'customer' AS dimension, * RENAME (customer_id AS member_id, customer_successor_id AS successor_id)
    FROM customer_life
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS n, lower(trim(period_type, ' ')) AS kind,
        coalesce(period_end_dt, DATE '9999-12-31') AS last_dt
    FROM lives
), paths AS (
    SELECT 'product' AS name, product_id AS leaf, [product_id, *COLUMNS('_lvl_id')] AS ids FROM product_dim
    UNION ALL SELECT 'location', location_id, [location_id, *COLUMNS('_lvl_id')] FROM location_dim
    UNION ALL SELECT 'customer', customer_id, [customer_id, *COLUMNS('_lvl_id')] FROM customer_dim
    UNION ALL SELECT 'distr_channel', distr_channel_id, [distr_channel_id, *COLUMNS('_lvl_id')] FROM channel_dim
), nodes AS (
    SELECT name, leaf, unnest(ids) AS id FROM paths
), scopes AS (
    SELECT * FROM (
        SELECT n, unnest(['product', 'location', 'customer', 'distr_channel']) AS name,
            unnest([product_lvl_id, location_lvl_id, customer_lvl_id, distr_channel_lvl_id]) AS id
        FROM numbered
    ) WHERE id IS NOT NULL
), overlapping AS (
    SELECT a.n, b.n AS other FROM numbered a JOIN numbered b USING (dimension, member_id)
    WHERE list_sort([a.kind, b.kind]) = ['active', 'end-of-life']
      AND a.period_start_dt <= least(a.last_dt, b.last_dt) AND b.period_start_dt <= least(a.last_dt, b.last_dt)
), apart AS (
    SELECT o.* FROM overlapping o JOIN scopes x ON x.n = o.n JOIN scopes y ON y.n = o.other AND y.name = x.name
    WHERE NOT EXISTS (
        SELECT 1 FROM nodes p JOIN nodes q USING (name, leaf) WHERE p.name = x.name AND p.id = x.id AND q.id = y.id
    )
), judged AS (
    SELECT * EXCLUDE (n, kind, last_dt),
        NOT EXISTS (SELECT 1 FROM paths WHERE name = dimension AND leaf = member_id) AS unknown_member,
        successor_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM paths WHERE name = dimension AND leaf = successor_id) AS unknown_successor,
        n IN (SELECT n FROM scopes ANTI JOIN nodes USING (name, id)) AS unknown_scope,
        (period_start_dt <= last_dt) IS NOT TRUE AS bad_interval,
        successor_id IS NOT NULL AND coalesce(relation_share, 0) <= 0 AS bad_share,
        n IN (SELECT n FROM (FROM overlapping EXCEPT FROM apart)) AS conflicting
    FROM numbered
)
SELECT * FROM judged WHERE unknown_member OR unknown_successor OR unknown_scope OR bad_interval OR bad_share OR conflicting
