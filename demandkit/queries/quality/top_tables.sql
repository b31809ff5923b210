SELECT row_number() OVER (ORDER BY issues DESC, input_table)::INT AS place, *
FROM ${findings_by_table} QUALIFY place <= 5
