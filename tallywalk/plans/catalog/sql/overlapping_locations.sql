SELECT run_ms, o.owner AS outer_owner, o.table_name AS outer_table, i.owner AS inner_owner, i.table_name AS inner_table,
       if(o.path = i.path, 'same', 'inside') AS relation, o.path AS outer_path
FROM table_paths o JOIN table_paths i USING (run_ms)
WHERE starts_with(i.path, o.path || '/') OR (i.path = o.path AND (o.owner, o.table_name) < (i.owner, i.table_name))
