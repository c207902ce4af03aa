SELECT owner, table_name, col_name AS column_name,
       CAST(row_number() OVER (PARTITION BY owner, table_name, col_name ORDER BY min(run_ms)) AS INTEGER) AS version,
       data_type, comment, min(run_ms) AS valid_from_ms, arg_max_null(next_ms, run_ms) AS valid_to_ms
FROM (
  SELECT *, run_no - row_number() OVER (
              PARTITION BY owner, table_name, col_name, data_type, comment ORDER BY run_ms) AS stretch
  FROM column_lines JOIN described_runs USING (run_ms) WHERE is_first
)
GROUP BY owner, table_name, col_name, data_type, comment, stretch
