SELECT *, sum(local_amt) OVER (PARTITION BY func_id, country_cd ORDER BY year_month ROWS 4 PRECEDING) AS trailing_amt
FROM (
  SELECT row_id, year_month, func_id, country_cd, local_amt,
         count(*) OVER (PARTITION BY func_id, country_cd, year_month) - 1 AS n_replaced
  FROM series_amounts
  WHERE year_month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY func_id, country_cd, year_month ORDER BY loaded_at DESC, row_id DESC) = 1
)
