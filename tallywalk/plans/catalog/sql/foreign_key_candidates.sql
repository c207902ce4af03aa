WITH cells AS (
  SELECT 'region' AS table_name, * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM region) ON COLUMNS(*))
  UNION ALL
  SELECT 'nation', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM nation) ON COLUMNS(*))
  UNION ALL
  SELECT 'customer', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM customer) ON COLUMNS(*))
  UNION ALL
  SELECT 'supplier', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM supplier) ON COLUMNS(*))
  UNION ALL
  SELECT 'part', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM part) ON COLUMNS(*))
  UNION ALL
  SELECT 'orders', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM orders) ON COLUMNS(*))
  UNION ALL
  SELECT 'lineitem', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM lineitem) ON COLUMNS(*))
  UNION ALL
  SELECT 'events', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM events) ON COLUMNS(*))
  UNION ALL
  SELECT 'documents', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM documents) ON COLUMNS(*))
  UNION ALL
  SELECT 'embeddings', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM embeddings) ON COLUMNS(*))
  UNION ALL
  SELECT 'pages', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM pages) ON COLUMNS(*))
  UNION ALL
  SELECT 'benchmark', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM benchmark) ON COLUMNS(*))
  UNION ALL
  SELECT 'labels', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM labels) ON COLUMNS(*))
  UNION ALL
  SELECT 'conversations', * FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM conversations) ON COLUMNS(*))
), counted AS (
  SELECT table_name, name AS column_name, value[1] = 'VARCHAR' AS is_text, value[2] AS content, count(*) AS n_rows
  FROM cells WHERE value[1] IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'VARCHAR') GROUP BY ALL
), profiled AS (
  SELECT *, count(content) OVER own AS n_values, sum(n_rows) FILTER (content IS NOT NULL) OVER own AS n_filled,
         count(content) OVER own = sum(n_rows) OVER own AS is_key
  FROM counted WINDOW own AS (PARTITION BY table_name, column_name)
)
SELECT c.table_name, c.column_name, k.table_name AS key_table, k.column_name AS key_column, c.n_values,
       count(*) AS n_matched, CAST(c.n_filled - sum(c.n_rows) AS BIGINT) AS n_orphan_rows,
       count(*) / k.n_values AS key_coverage
FROM profiled c JOIN profiled k USING (is_text, content)
WHERE k.is_key AND c.table_name <> k.table_name
GROUP BY c.table_name, c.column_name, k.table_name, k.column_name, c.n_values, c.n_filled, k.n_values
HAVING 10 * count(*) >= 9 * c.n_values
