WITH RECURSIVE linked AS (
  SELECT run_ms, a, b FROM similar_tables
  UNION
  SELECT l.run_ms, l.a, s.b FROM linked l JOIN similar_tables s ON s.run_ms = l.run_ms AND s.a = l.b
)
SELECT l.run_ms, a.owner AS owner, a.table_name AS table_name,
       min(b).owner AS leader_owner, min(b).table_name AS leader_table,
       count(*) AS cluster_size, count(DISTINCT names) AS n_variants
FROM linked l JOIN name_sets s ON s.run_ms = l.run_ms AND s.t = l.b
GROUP BY l.run_ms, a
