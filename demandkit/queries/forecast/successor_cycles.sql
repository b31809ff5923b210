WITH reached AS ${successor_paths}
SELECT there.source AS product_id, min(there.target) AS cycle_id, count(*) AS cycle_size
FROM reached there JOIN reached back ON there.target = back.source AND back.target = there.source GROUP BY ALL
