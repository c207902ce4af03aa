WITH later AS (
  SELECT run_ms, owner, table_name, detail['Created Time'] AS created, names, types FROM described
), earlier AS (
  SELECT next_ms AS run_ms, owner, table_name, created, names, types FROM later JOIN described_runs USING (run_ms)
)
SELECT run_ms, owner, min(gone.table_name) AS old_name, min(come.table_name) AS new_name, len(names) AS n_columns
FROM (SELECT * FROM earlier ANTI JOIN later USING (run_ms, owner, table_name)) gone
JOIN (SELECT * FROM later ANTI JOIN earlier USING (run_ms, owner, table_name)) come
  USING (run_ms, owner, created, names, types)
GROUP BY run_ms, owner, created, names, types
HAVING count(*) = 1
