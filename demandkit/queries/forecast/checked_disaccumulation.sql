WITH judged AS (
    SELECT *, CASE
        WHEN (period_dt <= period_end_dt) IS NOT TRUE THEN 'bad_interval'
        WHEN vf_forecast_value < 0 OR ml_forecast_value < 0 OR hybrid_forecast_value < 0 THEN 'negative_value'
        WHEN product_lvl_id6 IN (SELECT product_lvl_id6 FROM product_dim)
            AND location_lvl_id8 IN (SELECT location_id FROM location_dim)
            AND customer_lvl_id6 IN (SELECT customer_id FROM customer_dim)
            AND distr_channel_lvl_id6 IN (SELECT distr_channel_id FROM channel_dim) THEN 'published'
        ELSE 'unknown_member'
    END AS outcome,
    (date_trunc('week', period_end_dt)::DATE - date_trunc('week', period_dt)::DATE) // 7 + 1 AS weeks
    FROM forecast
)
SELECT location_lvl_id8, outcome, count(*) AS source_rows,
       coalesce(sum(weeks) FILTER (outcome = 'published'), 0)::BIGINT AS piece_rows,
       coalesce(sum(hybrid_forecast_value) FILTER (outcome = 'published'), 0) AS published_hybrid
FROM judged GROUP BY ALL
