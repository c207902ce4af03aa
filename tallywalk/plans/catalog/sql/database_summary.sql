SELECT run_ms, owner,
       count(table_name) AS n_tables,
       count(*) FILTER (detail['Type'] = 'VIEW') AS n_views,
       count(partition_names) AS n_partitioned,
       count(table_name) FILTER (n_columns IS NULL) AS n_columnless,
       CAST(coalesce(sum(n_columns), 0) AS BIGINT) AS n_columns,
       coalesce(max(n_columns), 0) AS max_columns
FROM (SELECT DISTINCT * FROM db_listing)
LEFT JOIN (SELECT * FROM listed_tables LEFT JOIN described USING (run_ms, owner, table_name)) USING (run_ms, owner)
GROUP BY ALL
