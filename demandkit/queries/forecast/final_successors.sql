WITH replaced AS (SELECT DISTINCT source FROM ${successor_links})
SELECT source AS product_id, target AS final_product_id, hops
FROM replaced LEFT JOIN (SELECT * FROM ${successor_paths} WHERE target NOT IN (FROM replaced)) USING (source)
