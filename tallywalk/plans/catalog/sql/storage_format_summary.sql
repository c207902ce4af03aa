SELECT CASE WHEN owner IS NULL THEN 'run' WHEN provider IS NULL THEN 'database' ELSE 'format' END AS level,
       run_ms, owner, table_type, provider, count(*) AS n_tables, count(size) AS n_sized,
       CAST(coalesce(sum(size), 0) AS DECIMAL(38, 0)) AS total_bytes
FROM (
  SELECT run_ms, owner, coalesce(detail['Type'], 'NA') AS table_type,
         coalesce(lower(detail['Provider']), 'NA') AS provider,
         TRY_CAST(regexp_extract(detail['Statistics'], '^([0-9]{1,18}) bytes', 1) AS BIGINT) AS size
  FROM described WHERE detail IS NOT NULL
)
GROUP BY GROUPING SETS ((run_ms, owner, table_type, provider), (run_ms, owner), (run_ms))
