SELECT * FROM description_lines SEMI JOIN listed_tables USING (run_ms, owner, table_name)
