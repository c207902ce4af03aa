SELECT run_ms, nullif(regexp_replace(COLUMNS('^(?:owner|table_.*)$'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM table_inventory SEMI JOIN listed_tables USING (run_ms, owner, table_name)
