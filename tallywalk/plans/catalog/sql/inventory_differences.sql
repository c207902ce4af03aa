SELECT run_ms, owner, table_name, attribute, by_name, by_section
FROM inventory_by_name UNPIVOT (by_name FOR attribute IN (COLUMNS(* EXCLUDE (run_ms, owner, table_name)))) n
JOIN (SELECT * EXCLUDE (n_columns, n_partition_columns) FROM table_inventory)
  UNPIVOT (by_section FOR attribute IN (COLUMNS(* EXCLUDE (run_ms, owner, table_name)))) s
  USING (run_ms, owner, table_name, attribute)
WHERE by_name <> by_section
