SELECT * FROM description_lines JOIN listed_columns USING (run_ms, owner, table_name, col_name)
