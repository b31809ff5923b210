SELECT dimension, member_id, open_dttm::DATE AS open_dt, close_dttm::DATE AS close_dt,
       count(*) FILTER (period_dt < open_dttm::DATE) AS rows_before,
       count(*) FILTER (period_dt > close_dttm::DATE) AS rows_after
FROM ${sales_by_member} JOIN ${load_dimensions} USING (dimension, member_id)
GROUP BY ALL HAVING rows_before + rows_after > 0
