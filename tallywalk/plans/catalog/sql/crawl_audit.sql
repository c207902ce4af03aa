SELECT *, 'not_described' AS problem FROM listed_tables ANTI JOIN table_descriptions USING (run_ms, owner, table_name)
UNION
SELECT run_ms, owner, table_name, 'not_listed'
FROM (SELECT run_ms, owner, table_name FROM column_listing UNION SELECT run_ms, owner, table_name FROM described)
ANTI JOIN table_listing USING (run_ms, owner, table_name)
WHERE owner <> ''
UNION
SELECT run_ms, owner, table_name, 'no_details' FROM described WHERE detail IS NULL AND owner <> ''
UNION
SELECT run_ms, owner, table_name, 'columns_differ'
FROM described
LEFT JOIN listed_sequences USING (run_ms, owner, table_name)
WHERE names IS DISTINCT FROM listed_names AND owner <> ''
UNION
SELECT run_ms, owner, table_name, 'saved_twice'
FROM (
  SELECT run_ms, owner, table_name, pos, 1 AS source FROM column_listing
  UNION ALL SELECT run_ms, owner, table_name, pos, 2 FROM table_descriptions
)
WHERE owner <> ''
GROUP BY run_ms, owner, table_name, pos, source HAVING count(*) > 1
