SELECT row_id, year_month, func_id, country_cd, local_amt,
       count(*) OVER frame AS n_amounts, sum(local_amt) OVER frame AS trailing_amt,
       min(local_amt) OVER frame AS trailing_low, max(local_amt) OVER frame AS trailing_high
FROM series_amounts
WHERE year_month IS NOT NULL AND isfinite(local_amt)
WINDOW frame AS (PARTITION BY func_id, country_cd ORDER BY year_month, row_id ROWS 249 PRECEDING)
