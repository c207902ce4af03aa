SELECT run_ms, owner, table_name,
       arg_min(data_type, pos) FILTER (is_type) AS table_type,
       arg_min(data_type, pos) FILTER (is_provider) AS table_provider,
       arg_min(data_type, pos) FILTER (is_properties) AS table_properties,
       arg_min(data_type, pos) FILTER (is_location) AS table_location,
       arg_min(data_type, pos) FILTER (is_serde) AS table_serde_properties,
       arg_min(data_type, pos) FILTER (is_storage) AS table_storage_properties
FROM label_matches
WHERE is_type OR is_provider OR is_properties OR is_location OR is_serde OR is_storage
GROUP BY ALL
