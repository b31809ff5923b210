-- Every stamp text in the tables that reads as a timestamp and is written exactly as that timestamp would be.
SELECT text, try_strptime(trim(text, ' '), '%d%b%Y:%H:%M:%S') AS stamp
FROM (
    SELECT modified_dttm AS text FROM promos
    UNION SELECT modified_dttm FROM product_dim
    UNION SELECT unnest([open_dttm, close_dttm, modified_dttm]) FROM location_dim
    UNION SELECT unnest([open_dttm, close_dttm, modified_dttm]) FROM customer_dim
    UNION SELECT unnest([open_dttm, close_dttm, modified_dttm]) FROM channel_dim
)
WHERE lower(strftime(stamp, '%d%b%Y:%H:%M:%S')) = lower(trim(text, ' ')) AND year(stamp) > 0
