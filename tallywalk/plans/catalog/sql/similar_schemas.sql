SELECT run_ms, a.owner AS owner_a, a.table_name AS table_a, b.owner AS owner_b, b.table_name AS table_b,
       n_shared, n_shared / n_union AS similarity
FROM similar_tables WHERE a < b
