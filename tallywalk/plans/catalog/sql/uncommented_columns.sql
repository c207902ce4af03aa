SELECT run_ms, owner, table_name, column_order_id, col_name, data_type FROM column_lines WHERE comment IS NULL
