SELECT request_id, run_ms,
       count(DISTINCT owner) FILTER (is_chosen) AS n_databases,
       count(table_name) FILTER (
         is_chosen AND (pieces[1] = 'N.A.' OR (table_name <> '' AND list_contains(pieces, table_name[1])))) AS n_tables
FROM (
  SELECT *, coalesce(db_name, 'N.A.') IN ('N.A.', owner) AS is_chosen,
         string_split(coalesce(table_initials, 'N.A.'), ',') AS pieces
  FROM inventory_requests,
       (SELECT * FROM (SELECT DISTINCT * FROM db_listing) LEFT JOIN listed_tables USING (run_ms, owner))
)
GROUP BY ALL
