SELECT 'total' AS section, NULL::VARCHAR AS label, issues, severity FROM ${findings_severity}
UNION ALL SELECT 'by_type', warning_type, issues, NULL FROM ${findings_by_type}
UNION ALL SELECT 'by_table', input_table, issues, NULL FROM ${findings_by_table}
