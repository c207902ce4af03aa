SELECT * FROM listed_tables ORDER BY ALL
