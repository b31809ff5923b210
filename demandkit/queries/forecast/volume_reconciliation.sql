WITH totals AS (
    SELECT product_lvl_id6, location_lvl_id8, customer_lvl_id6, distr_channel_lvl_id6,
           count(*) FILTER (NOT piece) AS source_rows, count(*) FILTER (piece) AS piece_rows,
           coalesce(sum(COLUMNS('(.*)_forecast_value')) FILTER (NOT piece), 0) AS "\1_source",
           coalesce(sum(COLUMNS('(.*)_forecast_value')) FILTER (piece), 0) AS "\1_split"
    FROM (SELECT *, false AS piece FROM forecast UNION ALL BY NAME SELECT *, true AS piece FROM ${disaccumulate})
    GROUP BY ALL
)
SELECT product_lvl_id6, location_lvl_id8, customer_lvl_id6, distr_channel_lvl_id6, source_rows, piece_rows,
       abs(vf_split - vf_source) <= 1e-8 + 1e-5 * abs(vf_source) AS vf_kept,
       abs(ml_split - ml_source) <= 1e-8 + 1e-5 * abs(ml_source) AS ml_kept,
       abs(hybrid_split - hybrid_source) <= 1e-8 + 1e-5 * abs(hybrid_source) AS hybrid_kept
FROM totals
