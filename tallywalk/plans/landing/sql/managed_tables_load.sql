SELECT 'customer' AS table_name, c_custkey AS entity_id, c_name AS entity_name, NULL AS entity_desc, NULL AS entity_cd
FROM customer
UNION ALL SELECT 'product', p_partkey, p_name, p_type, left(p_brand, 50) FROM part
UNION ALL SELECT 'organization', s_suppkey, s_name, NULL, NULL FROM supplier
