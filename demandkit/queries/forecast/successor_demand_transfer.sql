WITH RECURSIVE remaining AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM ${successor_links} link
    ANTI JOIN ${successor_paths} back ON back.source = link.target AND back.target = link.source
), own AS (
    SELECT product_id, coalesce(sum(shipments_qty) FILTER (shipments_qty > 0), 0) AS qty
    FROM sell_out WHERE product_id IS NOT NULL GROUP BY ALL
), flow(product_id, qty, steps) AS (
    SELECT product_id, qty, 0 FROM own
    UNION ALL
    SELECT target, sum(qty * share), steps + 1 FROM flow JOIN remaining ON product_id = source GROUP BY ALL
)
SELECT product_id, coalesce(sum(qty) FILTER (steps = 0), 0) AS own_qty,
       coalesce(sum(qty) FILTER (steps > 0), 0) AS inherited_qty
FROM (FROM flow UNION ALL SELECT target, 0, 1 FROM remaining)
WHERE product_id NOT IN (SELECT source FROM remaining) GROUP BY ALL
