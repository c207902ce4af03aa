SELECT *, 'table' AS kind FROM listed_tables UNION SELECT run_ms, owner, NULL, 'database' FROM db_listing
