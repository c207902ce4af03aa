SELECT run_ms, owner, stem, count(*) AS n_tables, min(number) AS first_no, max(number) AS last_no,
       max(number) - min(number) + 1 - count(DISTINCT number) AS n_missing,
       count(DISTINCT coalesce(listed_names, [])) AS n_layouts
FROM (
  SELECT *, regexp_replace(table_name, '_[0-9]+$', '') AS stem,
         CAST(regexp_extract(table_name, '[0-9]+$') AS INTEGER) AS number
  FROM listed_tables WHERE regexp_full_match(table_name, '(?s).+_[0-9]{1,9}')
)
LEFT JOIN listed_sequences USING (run_ms, owner, table_name)
GROUP BY ALL
HAVING count(*) > 1
