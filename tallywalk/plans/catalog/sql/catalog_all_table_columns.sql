SELECT * FROM column_inventory
