SELECT *, count(*) OVER frame AS n_rows, sum(local_amt) OVER frame AS trailing_amt
FROM order_series
WINDOW frame AS (PARTITION BY func_id, country_cd ORDER BY year_month RANGE INTERVAL 4 DAY PRECEDING)
