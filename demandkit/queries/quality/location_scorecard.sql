WITH counts AS (
    SELECT coalesce(f.location_id, l.location_id) AS location_id, l.location_id IS NOT NULL AS known,
           count(*) FILTER (warning_type = 'val_range') AS range_issues,
           count(*) FILTER (warning_type = 'cross_consistency') AS cross_issues,
           count(*) FILTER (warning_type = 'time_cross_consistency') AS time_issues,
           count(warning_type) AS issues
    FROM ${union_findings} f FULL JOIN location_dim l ON f.location_id = l.location_id
    GROUP BY 1, 2
)
SELECT counts.*, severity FROM counts LEFT JOIN ${severity_grades} ON issues BETWEEN fewest AND most
