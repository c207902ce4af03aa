SELECT * EXCLUDE (problem),
       sum(local_amt) OVER (
         PARTITION BY func_id, country_cd ORDER BY year_month NULLS FIRST, file_id, line_no ROWS 4 PRECEDING
       ) AS trailing_amt
FROM data_lines
