WITH sized AS (
  SELECT run_ms, owner, table_name,
         CAST(regexp_extract(value, '^[0-9]+') AS BIGINT) AS size_bytes,
         TRY_CAST(regexp_extract(value, '^[0-9]+ bytes, ([0-9]{1,18}) rows$', 1) AS BIGINT) AS n_rows
  FROM details WHERE label = 'Statistics' AND regexp_matches(value, '^[0-9]{1,18} bytes')
)
SELECT s.run_ms, s.owner,
       CAST(row_number() OVER (
         PARTITION BY s.run_ms, s.owner ORDER BY s.size_bytes DESC, s.table_name) AS INTEGER) AS place,
       s.table_name, s.size_bytes, s.n_rows, s.size_bytes - p.size_bytes AS growth_bytes
FROM sized s
JOIN described_runs r USING (run_ms)
LEFT JOIN sized p ON p.run_ms = r.previous_ms AND p.owner = s.owner AND p.table_name = s.table_name
QUALIFY place <= 5
