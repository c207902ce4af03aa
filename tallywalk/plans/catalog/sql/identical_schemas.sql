SELECT run_ms, owner, table_name,
       first_value(owner) OVER (alike ORDER BY owner, table_name) AS leader_owner,
       first_value(table_name) OVER (alike ORDER BY owner, table_name) AS leader_table,
       count(*) OVER alike AS group_size, n_columns
FROM described
WHERE n_columns > 0
WINDOW alike AS (PARTITION BY run_ms, [lower(name) FOR name IN names], types)
QUALIFY group_size > 1
