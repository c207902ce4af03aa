SELECT func_id, country_cd, row_id AS last_row_id, year_month AS last_date,
       first_value(year_month) OVER (in_order ROWS 4 PRECEDING) AS from_date,
       count(*) OVER (PARTITION BY func_id, country_cd) AS n_rows,
       sum(local_amt) OVER (in_order ROWS 4 PRECEDING) AS trailing_amt
FROM series_amounts
WINDOW in_order AS (PARTITION BY func_id, country_cd ORDER BY year_month NULLS FIRST, row_id)
QUALIFY row_number() OVER in_order = n_rows
