SELECT run_ms, owner, table_name, col_name AS column_name, column_order_id, data_type, comment,
       if(count(*) = 1, 'N', 'Y') AS partition_column_ind, count(*) AS n_lines
FROM listed_columns JOIN description_lines USING (run_ms, owner, table_name, col_name)
GROUP BY ALL
