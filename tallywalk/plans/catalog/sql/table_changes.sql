WITH runs AS (
  SELECT run_ms, lead(run_ms) OVER (ORDER BY run_ms) AS next_ms FROM (SELECT DISTINCT run_ms FROM db_listing)
), in_both AS (
  SELECT run_ms, owner FROM db_listing INTERSECT SELECT next_ms, owner FROM db_listing JOIN runs USING (run_ms)
), later AS (
  SELECT run_ms, owner, table_name, detail, true AS is_listed
  FROM listed_tables LEFT JOIN described USING (run_ms, owner, table_name)
), compared AS (
  SELECT run_ms, owner, table_name, e.is_listed AS was_listed, l.is_listed,
         e.detail AS old_detail, l.detail AS new_detail
  FROM (SELECT * REPLACE (next_ms AS run_ms) FROM later JOIN runs USING (run_ms)) e
  FULL JOIN later l USING (run_ms, owner, table_name)
)
SELECT * FROM (
  SELECT run_ms, owner, table_name, if(is_listed, 'created', 'dropped') AS change,
         CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
  FROM compared WHERE was_listed IS NULL OR is_listed IS NULL
  UNION ALL
  SELECT run_ms, owner, table_name, label,
         coalesce(old_detail[label], 'NA') AS was, coalesce(new_detail[label], 'NA') AS now
  FROM compared,
       unnest(['Type', 'Provider', 'Location', 'Table Properties', 'Serde Library', 'Storage Properties']) t(label)
  WHERE old_detail IS NOT NULL AND new_detail IS NOT NULL AND was <> now
) SEMI JOIN in_both USING (run_ms, owner)
