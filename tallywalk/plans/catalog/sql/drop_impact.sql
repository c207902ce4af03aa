SELECT run_ms, source_name, count(*) FILTER (depth = 1) AS n_direct, count(*) AS n_dependent, max(depth) AS max_depth
FROM view_paths WHERE view_name <> source_name
GROUP BY ALL
