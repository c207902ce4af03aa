SELECT owner, table_name,
       min(run_ms) OVER history AS first_run_ms, max(run_ms) OVER history AS last_run_ms,
       count(*) OVER history AS n_runs,
       n_columns, table_type, table_provider, table_location
FROM table_inventory SEMI JOIN table_descriptions USING (run_ms, owner, table_name)
WINDOW history AS (PARTITION BY owner, table_name)
QUALIFY run_ms = last_run_ms
