SELECT r.run_ms, view_name, source_name AS missing_name, max(t.run_ms) FILTER (t.run_ms < r.run_ms) AS last_seen_ms
FROM view_reads r LEFT JOIN listed_tables t ON lower(t.owner || '.' || t.table_name) = source_name
GROUP BY ALL
HAVING count(*) FILTER (t.run_ms = r.run_ms) = 0
