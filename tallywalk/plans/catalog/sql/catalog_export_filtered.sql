SELECT run_ms, owner, table_name, table_type, table_location, n_columns, n_partition_columns
FROM table_inventory SEMI JOIN visited_tables USING (run_ms, owner, table_name)
WHERE owner = 'raw_intake' AND table_name[1] IN ('a', 'c')
