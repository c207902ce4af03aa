SELECT p_partkey AS product_id, p_name AS product_name, p_type AS product_desc, left(p_brand, 50) AS product_cd
FROM part
