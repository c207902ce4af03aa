SELECT * EXCLUDE (n_columns, n_partition_columns)
FROM table_inventory SEMI JOIN listed_tables USING (run_ms, owner, table_name)
