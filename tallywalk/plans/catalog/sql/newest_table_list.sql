SELECT * FROM listed_tables WHERE run_ms = (SELECT max(run_ms) FROM table_listing)
