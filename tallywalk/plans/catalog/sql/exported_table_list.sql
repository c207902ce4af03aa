SELECT run_ms, nullif(regexp_replace(COLUMNS(['owner', 'table_name']), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM listed_tables
