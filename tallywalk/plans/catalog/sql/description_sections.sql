SELECT run_ms, owner, table_name, pos, coalesce(header[3:], 'Columns') AS section,
       CAST(row_number() OVER (PARTITION BY run_ms, owner, table_name, header_pos ORDER BY pos) AS INTEGER) AS seq,
       col_name, data_type, comment
FROM content_lines
