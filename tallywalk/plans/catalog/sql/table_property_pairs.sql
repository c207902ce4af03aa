SELECT run_ms, owner, table_name, label AS source, CAST(generate_subscripts(pairs, 1) AS INTEGER) AS seq,
       unnest([split_part(pair, '=', 1) FOR pair IN pairs]) AS property,
       unnest([pair[strpos(pair, '=') + 1:] FOR pair IN pairs]) AS value
FROM (
  SELECT *, [piece FOR piece IN string_split(
               regexp_replace(value[2:-2], ', ([A-Za-z0-9._-]+=)', chr(57344) || '\1', 'g'), chr(57344))
             IF regexp_matches(piece, '^[A-Za-z0-9._-]+=')] AS pairs
  FROM details WHERE label IN ('Table Properties', 'Storage Properties') AND value LIKE '[%]'
)
