WITH fields AS (
    SELECT 'sell_out' AS owner, column_name, column_type FROM (DESCRIBE sell_out)
    UNION ALL SELECT 'stock', column_name, column_type FROM (DESCRIBE stock)
    UNION ALL SELECT 'prices', column_name, column_type FROM (DESCRIBE prices)
    UNION ALL SELECT 'promos', column_name, column_type FROM (DESCRIBE promos)
    UNION ALL SELECT 'assort_matrix', column_name, column_type FROM (DESCRIBE assort_matrix)
    UNION ALL SELECT 'product_dim', column_name, column_type FROM (DESCRIBE product_dim)
    UNION ALL SELECT 'location_dim', column_name, column_type FROM (DESCRIBE location_dim)
    UNION ALL SELECT 'customer_dim', column_name, column_type FROM (DESCRIBE customer_dim)
    UNION ALL SELECT 'channel_dim', column_name, column_type FROM (DESCRIBE channel_dim)
), pairs AS (
    SELECT a.owner AS input_table, b.owner AS other_table, bool_or(column_name LIKE '%id%') AS has_id,
           bool_or(column_name LIKE '%id%' AND regexp_matches(column_name, 'product|location')) AS has_time_id,
           bool_or(ends_with(column_name, '_dt')) AS has_date
    FROM fields a JOIN fields b USING (column_name, column_type) GROUP BY ALL
), settings AS (
    SELECT check_id, check_name, client, input_table, var_name,
           if(count(DISTINCT var_value) = 1, min(var_value), NULL) AS given
    FROM dq_parameters GROUP BY ALL
), checks AS (
    SELECT check_id, check_name, client, input_table, min(given) FILTER (var_name = 'column') AS checked_column,
           min(given) FILTER (var_name = 'threshold' AND regexp_full_match(given, '-?[0-9]+(\.[0-9]+)?')) AS threshold,
           min(given) FILTER (var_name = 'other_table') AS other_table
    FROM settings GROUP BY ALL
)
SELECT check_id, check_name, client, input_table, CASE
    WHEN coalesce(check_name, '') NOT IN ('val_range', 'cross_consistency', 'time_cross_consistency')
        THEN 'unknown_check'
    WHEN check_name = 'val_range' AND checked_column IS NULL THEN 'bad_setting'
    WHEN check_name <> 'val_range' AND other_table IS NULL THEN 'bad_setting'
    WHEN check_name <> 'cross_consistency' AND threshold IS NULL THEN 'bad_setting'
    WHEN NOT EXISTS (SELECT 1 FROM fields WHERE owner = input_table) THEN 'missing_table'
    WHEN check_name <> 'val_range' AND NOT EXISTS (SELECT 1 FROM fields WHERE owner = other_table) THEN 'missing_table'
    WHEN check_name = 'val_range' AND NOT EXISTS (
        SELECT 1 FROM fields
        WHERE owner = input_table AND column_name = checked_column AND column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
    ) THEN 'missing_column'
    WHEN check_name = 'cross_consistency' AND has_id IS NOT TRUE THEN 'no_shared_id'
    WHEN check_name = 'time_cross_consistency' AND has_time_id IS NOT TRUE THEN 'no_shared_id'
    WHEN check_name = 'time_cross_consistency' AND has_date IS NOT TRUE THEN 'no_shared_date'
    ELSE 'ready'
END AS status
FROM checks LEFT JOIN pairs USING (input_table, other_table)
