SELECT run_ms, 'db_listing' AS saved_table, count(*) AS n_rows FROM db_listing GROUP BY run_ms
UNION ALL SELECT run_ms, 'table_listing', count(*) FROM table_listing GROUP BY run_ms
UNION ALL SELECT run_ms, 'column_listing', count(*) FROM column_listing GROUP BY run_ms
UNION ALL SELECT run_ms, 'table_descriptions', count(*) FROM table_descriptions GROUP BY run_ms
