SELECT run_ms, folder, first_table.owner AS owner, first_table.table_name AS table_name,
       count(*) FILTER (path = folder) AS n_sharing, count(*) FILTER (path <> folder) AS n_inside
FROM (
  SELECT run_ms, path AS folder, min({'owner': owner, 'table_name': table_name}) AS first_table
  FROM table_paths GROUP BY ALL
) JOIN (SELECT run_ms, path FROM table_paths) USING (run_ms)
WHERE starts_with(path || '/', folder || '/')
GROUP BY ALL
HAVING count(*) > 1
