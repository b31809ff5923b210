SELECT issues, severity
FROM (SELECT count(*) AS issues FROM ${union_findings}) LEFT JOIN ${severity_grades} ON issues BETWEEN fewest AND most
