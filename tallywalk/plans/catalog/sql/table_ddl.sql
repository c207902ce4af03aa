SELECT run_ms, owner, table_name,
       concat(
         'CREATE TABLE `', replace(owner, '`', '``'), '`.`', replace(table_name, '`', '``'), '` (', definitions, ')',
         ' USING ' || detail['Provider'],
         ' PARTITIONED BY (' || array_to_string(
           ['`' || replace(name, '`', '``') || '`' FOR name IN partition_names], ', ') || ')',
         CASE WHEN detail['Type'] = 'EXTERNAL'
              THEN ' LOCATION ''' || replace(replace(detail['Location'], '\', '\\'), '''', '\''') || '''' END
       ) AS ddl
FROM described
JOIN (
  SELECT run_ms, owner, table_name,
         string_agg(concat(
           '`', replace(col_name, '`', '``'), '` ', data_type,
           ' COMMENT ''' || replace(replace(nullif(comment, ''), '\', '\\'), '''', '\''') || ''''
         ), ', ' ORDER BY pos) AS definitions
  FROM column_lines GROUP BY ALL
) USING (run_ms, owner, table_name)
WHERE detail['Type'] IS DISTINCT FROM 'VIEW'
