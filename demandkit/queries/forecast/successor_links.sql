SELECT product_id AS source, product_successor_id AS target,
       coalesce(max(relation_share) FILTER (relation_share > 0), 1) AS weight
FROM product_life WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY ALL
