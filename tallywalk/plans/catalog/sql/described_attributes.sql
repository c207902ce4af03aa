SELECT run_ms, owner, table_name,
       coalesce(detail['Type'], 'NA') AS table_type,
       coalesce(detail['Provider'], 'NA') AS table_provider,
       coalesce(detail['Table Properties'], 'NA') AS table_properties,
       coalesce(detail['Location'], 'NA') AS table_location,
       coalesce(detail['Serde Library'], 'NA') AS table_serde_properties,
       coalesce(detail['Storage Properties'], 'NA') AS table_storage_properties
FROM described
WHERE detail IS NOT NULL
