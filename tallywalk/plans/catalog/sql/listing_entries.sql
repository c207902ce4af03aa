SELECT DISTINCT * FROM table_listing
