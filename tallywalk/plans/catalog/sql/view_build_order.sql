WITH cyclic AS (
  SELECT run_ms, source_name FROM view_paths WHERE view_name = source_name
), blocked AS (
  SELECT DISTINCT run_ms, view_name, true AS is_blocked FROM view_paths SEMI JOIN cyclic USING (run_ms, source_name)
), longest AS (
  SELECT run_ms, view_name, max(depth) AS n_steps
  FROM view_walks SEMI JOIN (SELECT run_ms, view_name AS source_name FROM views) USING (run_ms, source_name)
  GROUP BY ALL
)
SELECT run_ms, view_name, coalesce(n_sources, 0) AS n_sources,
       CASE WHEN is_blocked IS NULL THEN coalesce(n_steps, 0) + 1 END AS wave
FROM (SELECT DISTINCT run_ms, view_name FROM views)
LEFT JOIN (SELECT run_ms, view_name, count(*) AS n_sources FROM view_reads GROUP BY ALL) USING (run_ms, view_name)
LEFT JOIN blocked USING (run_ms, view_name)
LEFT JOIN longest USING (run_ms, view_name)
