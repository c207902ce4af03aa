SELECT run_ms, owner, table_name, column_order_id, term, col_name AS column_name, data_type,
       contains(replace(lower(col_name), ' ', ''), term) AS in_name,
       coalesce(contains(replace(lower(comment), ' ', ''), term), false) AS in_comment
FROM column_lines, unnest(['email', 'phone', 'unitprice', 'customer_id', 'größe']) t(term)
WHERE in_name OR in_comment
