-- A run can begin or end only on or next to an end of an interval, so only those days are tested.
WITH spans AS (
    SELECT listed, [product_id, location_id, customer_id, distr_channel_id] AS ids, first_dt,
           coalesce(last_dt, DATE '5999-01-01') AS last_dt
    FROM (
        SELECT true AS listed, product_id, location_id, customer_id, distr_channel_id,
               start_dt AS first_dt, end_dt AS last_dt
        FROM assort_matrix WHERE lower(trim(status, ' ')) = 'active'
        UNION
        SELECT false, product_id, location_id, customer_id, distr_channel_id, period_start_dt, period_end_dt FROM prices
    )
    WHERE list_count(ids) = 4
), candidates AS (
    SELECT DISTINCT ids, unnest([first_dt - 1, first_dt, last_dt, last_dt + 1]) AS day FROM spans
), unpriced AS (
    SELECT ids, day, shift
    FROM candidates JOIN spans USING (ids), (VALUES (-1), (0), (1)) shifts(shift)
    WHERE day + shift BETWEEN first_dt AND last_dt GROUP BY ALL HAVING bool_and(listed)
), edges AS (
    SELECT ids, day, min(shift) = 0 AS begins, max(shift) = 0 AS ends
    FROM unpriced GROUP BY ALL HAVING bool_or(shift = 0)
)
SELECT ids[1] AS product_id, ids[2] AS location_id, ids[3] AS customer_id, ids[4] AS distr_channel_id,
       a.day AS first_dt, min(b.day) AS last_dt
FROM edges a JOIN edges b USING (ids) WHERE a.begins AND b.ends AND b.day >= a.day GROUP BY ALL
