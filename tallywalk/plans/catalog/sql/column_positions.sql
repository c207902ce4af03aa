SELECT * FROM listed_columns
