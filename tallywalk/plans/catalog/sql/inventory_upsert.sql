SELECT owner, table_name, run_ms, table_type, table_location, n_columns
FROM table_inventory
SEMI JOIN listed_tables USING (run_ms, owner, table_name)
SEMI JOIN (SELECT owner, max(run_ms) AS run_ms FROM db_listing GROUP BY owner) USING (run_ms, owner)
