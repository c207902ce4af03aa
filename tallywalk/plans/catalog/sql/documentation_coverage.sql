SELECT run_ms, owner,
       count(*) AS n_tables,
       count(*) FILTER (regexp_matches(detail['Comment'], '[^ \t\r\n]')) AS n_commented_tables,
       count(*) FILTER (n_commented = n_columns) AS n_complete_tables,
       CAST(sum(n_columns) AS BIGINT) AS n_columns,
       CAST(sum(n_commented) AS BIGINT) AS n_commented_columns,
       sum(n_commented) / sum(n_columns) AS coverage
FROM described
JOIN (
  SELECT run_ms, owner, table_name, count(*) FILTER (regexp_matches(comment, '[^ \t\r\n]')) AS n_commented
  FROM column_lines GROUP BY ALL
) USING (run_ms, owner, table_name)
GROUP BY run_ms, owner
