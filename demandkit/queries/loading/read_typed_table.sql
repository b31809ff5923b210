SELECT promos.* REPLACE (starts.day AS period_start_dt, ends.day AS period_end_dt, stamp AS modified_dttm),
       nullif(concat_ws(',',
           if(trim(period_start_dt, ' ') <> '' AND starts.day IS NULL, 'period_start_dt', NULL),
           if(trim(period_end_dt, ' ') <> '' AND ends.day IS NULL, 'period_end_dt', NULL),
           if(trim(modified_dttm, ' ') <> '' AND stamp IS NULL, 'modified_dttm', NULL)
       ), '') AS bad_columns
FROM promos
LEFT JOIN ${date_texts} starts ON lower(trim(period_start_dt, ' ')) = starts.text
LEFT JOIN ${date_texts} ends ON lower(trim(period_end_dt, ' ')) = ends.text
LEFT JOIN ${stamp_texts} stamps ON modified_dttm = stamps.text
