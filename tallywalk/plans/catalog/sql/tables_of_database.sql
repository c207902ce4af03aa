SELECT * FROM listed_tables WHERE owner = 'raw_intake'
