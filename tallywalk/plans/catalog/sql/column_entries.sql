SELECT DISTINCT * FROM column_listing
