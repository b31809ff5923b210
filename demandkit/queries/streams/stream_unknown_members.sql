SELECT dimension, member_id, count(*) AS fact_rows, min(period_dt) AS first_dt, max(period_dt) AS last_dt
FROM ${sales_by_member} ANTI JOIN ${load_dimensions} USING (dimension, member_id) GROUP BY ALL
