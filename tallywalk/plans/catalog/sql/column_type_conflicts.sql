SELECT *, row_number() OVER (PARTITION BY run_ms, column_name ORDER BY n_columns DESC, data_type) = 1 AS is_usual
FROM (
  SELECT run_ms, lower(col_name) AS column_name, data_type, count(*) AS n_columns, count(DISTINCT owner) AS n_databases
  FROM column_lines GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY run_ms, column_name) > 1
