SELECT s_suppkey AS organization_id, s_name AS organization_name,
       CAST(NULL AS VARCHAR) AS organization_desc, CAST(NULL AS VARCHAR) AS organization_cd
FROM supplier
