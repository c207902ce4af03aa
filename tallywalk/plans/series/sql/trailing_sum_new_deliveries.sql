SELECT file_id, line_no, year_month, func_id, country_cd, local_amt,
       sum(local_amt) OVER frame AS trailing_amt, CAST(count(row_id) OVER frame AS INTEGER) AS n_history
FROM (SELECT *, true AS is_new FROM data_lines UNION ALL BY NAME SELECT *, false AS is_new FROM series_amounts)
WINDOW frame AS (
  PARTITION BY func_id, country_cd ORDER BY year_month NULLS FIRST, is_new, row_id, file_id, line_no ROWS 4 PRECEDING)
QUALIFY is_new
