-- Every product with every product that it reaches, and the fewest links between them, found breadth first.
WITH RECURSIVE links AS ${successor_links}, paths(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.source, links.target, hops + 1
    FROM paths JOIN links ON paths.target = links.source
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.paths seen WHERE seen.source = paths.source AND seen.target = links.target
    )
)
SELECT * FROM paths
