SELECT * FROM listed_tables WHERE table_name[1] IN ('a', 'c')
