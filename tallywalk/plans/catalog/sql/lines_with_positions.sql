SELECT * FROM description_lines LEFT JOIN listed_columns USING (run_ms, owner, table_name, col_name)
