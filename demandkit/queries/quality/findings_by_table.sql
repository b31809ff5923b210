SELECT input_table, count(*) AS issues FROM ${union_findings} GROUP BY ALL
