WITH earlier AS (
    SELECT product_id, location_id, period_dt FROM sell_out WHERE modified_dttm < TIMESTAMP '2024-04-01'
    EXCEPT
    SELECT product_id, location_id, period_dt FROM stock WHERE modified_dttm < TIMESTAMP '2024-04-01'
), later AS (
    SELECT product_id, location_id, period_dt FROM sell_out EXCEPT SELECT product_id, location_id, period_dt FROM stock
)
SELECT *, 'resolved' AS state FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, 'open' FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'new' FROM (FROM later EXCEPT FROM earlier)
