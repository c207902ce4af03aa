SELECT row_id, year_month, func_id, country_cd, local_amt,
       count(finite) OVER frame AS n_amounts,
       avg(finite) OVER frame AS moving_avg,
       min(finite) OVER frame AS moving_min,
       max(finite) OVER frame AS moving_max
FROM (SELECT *, CASE WHEN isfinite(local_amt) THEN local_amt END AS finite FROM series_amounts)
WINDOW frame AS (PARTITION BY func_id, country_cd ORDER BY year_month NULLS FIRST, row_id ROWS 4 PRECEDING)
