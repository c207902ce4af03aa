SELECT func_id, country_cd, year_month,
       sum(day_amt) OVER (by_date RANGE INTERVAL 4 DAY PRECEDING) AS amt_5d,
       sum(day_amt) OVER (by_date RANGE INTERVAL 29 DAY PRECEDING) AS amt_30d,
       sum(day_amt) OVER (by_date RANGE INTERVAL 89 DAY PRECEDING) AS amt_90d,
       sum(day_amt) OVER (by_date RANGE INTERVAL 364 DAY PRECEDING) AS amt_365d,
       sum(day_amt) OVER (PARTITION BY func_id, country_cd, year(year_month) ORDER BY year_month) AS ytd_amt,
       CAST(sum(n_rows) OVER (by_date RANGE INTERVAL 364 DAY PRECEDING) AS BIGINT) AS n_rows_365d
FROM daily_totals
WINDOW by_date AS (PARTITION BY func_id, country_cd ORDER BY year_month)
