SELECT row_id, year_month, func_id, country_cd,
       CASE WHEN is_new THEN 'insert' ELSE 'update' END AS action,
       CASE WHEN NOT is_new THEN sum(local_amt) OVER among_its_kind END AS old_amt,
       sum(local_amt) OVER frame AS new_amt
FROM (SELECT *, loaded_at >= TIMESTAMP '2024-12-01' AS is_new FROM series_amounts)
WINDOW frame AS (PARTITION BY func_id, country_cd ORDER BY year_month NULLS FIRST, row_id ROWS 4 PRECEDING),
       among_its_kind AS (
         PARTITION BY func_id, country_cd, is_new ORDER BY year_month NULLS FIRST, row_id ROWS 4 PRECEDING)
QUALIFY bool_or(is_new) OVER frame
