SELECT * FROM description_lines ANTI JOIN column_listing USING (run_ms, owner, table_name, col_name)
