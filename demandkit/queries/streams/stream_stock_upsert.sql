WITH days AS (
    SELECT product_id, location_id, period_dt, stock_qty, modified_dttm
    FROM stock WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND period_dt IS NOT NULL
    QUALIFY delete_flg IS DISTINCT FROM 1 AND row_number() OVER (
        PARTITION BY product_id, location_id, period_dt
        ORDER BY modified_dttm DESC NULLS LAST, delete_flg IS DISTINCT FROM 1, stock_qty DESC NULLS LAST
    ) = 1
)
SELECT * FROM days QUALIFY period_dt = max(period_dt) OVER (PARTITION BY product_id, location_id)
