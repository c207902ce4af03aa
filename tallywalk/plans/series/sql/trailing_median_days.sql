SELECT func_id, country_cd, year_month, count(*) OVER frame AS n_amounts, median(local_amt) OVER frame AS median_amt
FROM usable_amounts
WINDOW frame AS (PARTITION BY func_id, country_cd ORDER BY year_month RANGE INTERVAL 4 DAY PRECEDING)
QUALIFY row_number() OVER (PARTITION BY func_id, country_cd, year_month) = 1
