WITH versions AS (
  SELECT run_ms, CAST(row_number() OVER (ORDER BY run_ms) AS INTEGER) AS version_no
  FROM (SELECT DISTINCT run_ms FROM db_listing)
), contents AS (
  SELECT 'all_tables' AS inventory_name, run_ms, owner, table_name,
         [[table_type, table_provider, table_properties, table_location,
           table_serde_properties, table_storage_properties]] AS content
  FROM table_inventory
  UNION ALL
  SELECT 'all_table_columns', run_ms, owner, table_name,
         list([column_name, data_type, comment, partition_column_ind] ORDER BY column_order_id)
  FROM column_inventory GROUP BY run_ms, owner, table_name
), published AS (
  SELECT * FROM contents JOIN versions USING (run_ms) SEMI JOIN visited_tables USING (run_ms, owner, table_name)
), compared AS (
  SELECT *
  FROM (SELECT inventory_name, version_no + 1 AS version_no, owner, table_name, content AS earlier FROM published)
  FULL JOIN (SELECT inventory_name, version_no, owner, table_name, content AS later FROM published)
    USING (inventory_name, version_no, owner, table_name)
)
SELECT run_ms, inventory_name, version_no, owner, table_name,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(len(earlier), 0) AS n_rows_before, coalesce(len(later), 0) AS n_rows_after
FROM compared JOIN versions USING (version_no)
WHERE version_no > 1 AND earlier IS DISTINCT FROM later
