SELECT * FROM listed_tables
