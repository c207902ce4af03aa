SELECT run_ms,
       nullif(regexp_replace(
         COLUMNS(['owner', 'table_name', 'column_name']), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''),
       column_order_id,
       nullif(regexp_replace(COLUMNS(['data_type', 'comment']), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''),
       partition_column_ind
FROM column_inventory
