SELECT * FROM inventory_by_name
