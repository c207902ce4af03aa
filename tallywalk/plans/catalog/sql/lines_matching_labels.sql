SELECT run_ms, owner, table_name, pos, col_name, data_type, comment
FROM label_matches
WHERE is_type OR is_provider OR is_properties OR is_location OR is_serde OR is_storage
