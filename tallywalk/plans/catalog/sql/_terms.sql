listed_tables AS (
  SELECT DISTINCT run_ms, owner, table_name FROM table_listing WHERE owner <> ''
),
visited_tables AS (
  SELECT * FROM listed_tables SEMI JOIN db_listing USING (run_ms, owner)
),
listed_columns AS (
  SELECT run_ms, owner, table_name, col_name,
         CAST(row_number() OVER (PARTITION BY run_ms, owner, table_name ORDER BY pos) AS INTEGER) AS column_order_id
  FROM (SELECT DISTINCT * FROM column_listing)
),
listed_sequences AS (
  SELECT run_ms, owner, table_name, list(col_name ORDER BY column_order_id) AS listed_names
  FROM listed_columns GROUP BY ALL
),
description_lines AS (
  SELECT DISTINCT * FROM table_descriptions
),
content_lines AS (
  SELECT * EXCLUDE (is_header)
  FROM (
    SELECT *,
           last_value(CASE WHEN is_header THEN col_name END IGNORE NULLS) OVER so_far AS header,
           max(CASE WHEN is_header THEN pos END) OVER so_far AS header_pos
    FROM (SELECT *, starts_with(col_name, '# ') AND data_type = '' AS is_header FROM description_lines)
    WINDOW so_far AS (PARTITION BY run_ms, owner, table_name ORDER BY pos)
  )
  WHERE NOT is_header AND col_name NOT IN ('', '# col_name')
),
partition_lines AS (
  SELECT * FROM content_lines WHERE header = '# Partition Information'
),
column_lines AS (
  SELECT c.*,
         CAST(row_number() OVER (PARTITION BY run_ms, owner, table_name ORDER BY pos) AS INTEGER) AS column_order_id,
         pos = min(pos) OVER (PARTITION BY run_ms, owner, table_name, col_name) AS is_first,
         CASE WHEN p.col_name IS NULL THEN 'N' ELSE 'Y' END AS partition_column_ind
  FROM content_lines c
  LEFT JOIN (SELECT DISTINCT run_ms, owner, table_name, col_name FROM partition_lines) p
    USING (run_ms, owner, table_name, col_name)
  WHERE header IS NULL
),
details AS (
  SELECT run_ms, owner, table_name, col_name AS label, arg_min(data_type, pos) AS value
  FROM content_lines WHERE header = '# Detailed Table Information' GROUP BY ALL
),
described AS (
  SELECT *
  FROM (SELECT DISTINCT run_ms, owner, table_name FROM table_descriptions)
  LEFT JOIN (
    SELECT run_ms, owner, table_name, count(*) AS n_columns,
           count(*) FILTER (partition_column_ind = 'Y') AS n_partition_columns,
           list(col_name ORDER BY pos) AS names, list(data_type ORDER BY pos) AS types
    FROM column_lines GROUP BY ALL
  ) USING (run_ms, owner, table_name)
  LEFT JOIN (
    SELECT run_ms, owner, table_name, list(col_name ORDER BY pos) AS partition_names,
           string_agg(lower(col_name) || ' ' || data_type, ', ' ORDER BY pos) AS layout
    FROM partition_lines GROUP BY ALL
  ) USING (run_ms, owner, table_name)
  LEFT JOIN (
    SELECT run_ms, owner, table_name, map(list(label), list(value)) AS detail FROM details GROUP BY ALL
  ) USING (run_ms, owner, table_name)
),
table_inventory AS (
  SELECT run_ms, owner, table_name,
         if(n_columns > 0, coalesce(detail['Type'], 'NA'), 'XML') AS table_type,
         if(n_columns > 0, coalesce(detail['Provider'], 'NA'), 'NA') AS table_provider,
         if(n_columns > 0, coalesce(detail['Table Properties'], 'NA'), 'NA') AS table_properties,
         if(n_columns > 0, coalesce(detail['Location'], 'NA'), 'NA') AS table_location,
         if(n_columns > 0, coalesce(detail['Serde Library'], 'NA'), 'NA') AS table_serde_properties,
         if(n_columns > 0, coalesce(detail['Storage Properties'], 'NA'), 'NA') AS table_storage_properties,
         coalesce(n_columns, 0) AS n_columns,
         coalesce(n_partition_columns, 0) AS n_partition_columns
  FROM listed_tables FULL JOIN described USING (run_ms, owner, table_name)
),
column_inventory AS (
  SELECT run_ms, owner, table_name, col_name AS column_name, column_order_id, data_type, comment, partition_column_ind
  FROM column_lines SEMI JOIN listed_tables USING (run_ms, owner, table_name)
),
described_runs AS (
  SELECT run_ms, lag(run_ms) OVER by_start AS previous_ms, lead(run_ms) OVER by_start AS next_ms,
         row_number() OVER by_start AS run_no
  FROM (SELECT DISTINCT run_ms FROM table_descriptions)
  WINDOW by_start AS (ORDER BY run_ms)
),
table_paths AS (
  SELECT run_ms, owner, table_name, rtrim(value, '/') AS path FROM details WHERE label = 'Location' AND path <> ''
),
views AS (
  SELECT run_ms, lower(owner || '.' || table_name) AS view_name, lower(owner) AS owner, value AS text
  FROM details WHERE label = 'View Text'
),
view_reads AS (
  SELECT DISTINCT run_ms, view_name, if(contains(name, '.'), name, owner || '.' || name) AS source_name
  FROM (
    SELECT *, regexp_extract(plain[start:], '^\W(?:from|join)\s+([a-z0-9_]+(?:\.[a-z0-9_]+)?)', 1) AS name
    FROM (
      SELECT *, unnest([i FOR i IN range(1, length(plain)) IF plain[i + 1:i + 4] IN ('from', 'join')]) AS start
      FROM (SELECT *, ' ' || replace(lower(text), '`', '') AS plain FROM views)
    )
  )
  WHERE name <> ''
),
view_walks AS (
  SELECT *, 1 AS depth, [source_name] AS seen FROM view_reads
  UNION ALL
  SELECT w.run_ms, w.view_name, r.source_name, depth + 1, list_append(seen, r.source_name)
  FROM view_walks w JOIN view_reads r ON r.run_ms = w.run_ms AND r.view_name = w.source_name
  WHERE NOT list_contains(seen, r.source_name)
),
view_paths AS (
  SELECT run_ms, view_name, source_name, min(depth) AS depth FROM view_walks GROUP BY ALL
),
table_names AS (
  SELECT DISTINCT run_ms, owner, table_name, lower(col_name) AS name FROM column_listing
),
name_sets AS (
  SELECT run_ms, {'owner': owner, 'table_name': table_name} AS t, list(name ORDER BY name) AS names
  FROM table_names GROUP BY ALL HAVING count(*) >= 5
),
similar_tables AS (
  SELECT run_ms, a.t AS a, b.t AS b, count(*) AS n_shared, a.n + b.n - count(*) AS n_union
  FROM (SELECT run_ms, t, len(names) AS n, unnest(names) AS name FROM name_sets) a
  JOIN (SELECT run_ms, t, len(names) AS n, unnest(names) AS name FROM name_sets) b USING (run_ms, name)
  GROUP BY run_ms, a.t, b.t, a.n, b.n
  HAVING 5 * n_shared >= 4 * n_union
),
label_matches AS (
  SELECT *,
         contains(replace(lower(col_name), ' ', ''), 'type') AS is_type,
         contains(lower(col_name), 'provider') AS is_provider,
         contains(replace(lower(col_name), ' ', ''), 'tableproperties') AS is_properties,
         contains(lower(col_name), 'location') AS is_location,
         contains(replace(lower(col_name), ' ', ''), 'serdelibrary') AS is_serde,
         contains(replace(lower(col_name), ' ', ''), 'storageproperties') AS is_storage
  FROM description_lines
),
inventory_by_name AS (
  SELECT run_ms, owner, table_name,
         if(listed, coalesce(arg_min(data_type, pos) FILTER (is_type), 'NA'), 'XML') AS table_type,
         if(listed, coalesce(arg_min(data_type, pos) FILTER (is_provider), 'NA'), 'NA') AS table_provider,
         if(listed, coalesce(arg_min(data_type, pos) FILTER (is_properties), 'NA'), 'NA') AS table_properties,
         if(listed, coalesce(arg_min(data_type, pos) FILTER (is_location), 'NA'), 'NA') AS table_location,
         if(listed, coalesce(arg_min(data_type, pos) FILTER (is_serde), 'NA'), 'NA') AS table_serde_properties,
         if(listed, coalesce(arg_min(data_type, pos) FILTER (is_storage), 'NA'), 'NA') AS table_storage_properties
  FROM listed_tables
  LEFT JOIN (SELECT DISTINCT run_ms, owner, table_name, true AS listed FROM column_listing)
    USING (run_ms, owner, table_name)
  LEFT JOIN (SELECT * FROM label_matches ANTI JOIN column_listing USING (run_ms, owner, table_name, col_name))
    USING (run_ms, owner, table_name)
  GROUP BY run_ms, owner, table_name, listed
)
