WITH records AS (
    SELECT DISTINCT product_id, location_id, customer_id, distr_channel_id, price_type, price,
           period_start_dt AS starts, coalesce(period_end_dt, DATE '5999-01-01') AS ends
    FROM prices WHERE starts <= ends
)
SELECT product_id, location_id, customer_id, distr_channel_id, price_type,
       greatest(a.starts, b.starts) AS first_dt, least(a.ends, b.ends) AS last_dt,
       a.price AS low_price, b.price AS high_price
FROM records a JOIN records b USING (product_id, location_id, customer_id, distr_channel_id, price_type)
WHERE a.price < b.price AND a.starts <= b.ends AND b.starts <= a.ends
