SELECT DISTINCT * FROM db_listing
