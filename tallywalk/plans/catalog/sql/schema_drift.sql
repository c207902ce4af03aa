WITH earlier AS (
  SELECT next_ms AS run_ms, owner, table_name, col_name, data_type, comment
  FROM column_lines JOIN described_runs USING (run_ms) WHERE is_first
), later AS (
  SELECT run_ms, owner, table_name, col_name, data_type, comment FROM column_lines WHERE is_first
), compared AS (
  SELECT run_ms, owner, table_name, col_name AS column_name,
         CASE WHEN e.data_type IS NULL THEN 'added'
              WHEN l.data_type IS NULL THEN 'dropped'
              WHEN e.data_type <> l.data_type THEN 'retyped'
              WHEN e.comment IS DISTINCT FROM l.comment THEN 'recommented' END AS change,
         e.data_type AS old_type, l.data_type AS new_type
  FROM earlier e FULL JOIN later l USING (run_ms, owner, table_name, col_name)
)
SELECT * FROM compared
SEMI JOIN earlier USING (run_ms, owner, table_name)
SEMI JOIN later USING (run_ms, owner, table_name)
WHERE change IS NOT NULL
