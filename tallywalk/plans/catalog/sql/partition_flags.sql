SELECT run_ms, owner, table_name, col_name AS column_name, column_order_id, partition_column_ind FROM column_lines
