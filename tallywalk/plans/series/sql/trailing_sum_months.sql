SELECT func_id, country_cd, month_start, month_amt,
       sum(month_amt) OVER (by_month RANGE 4 PRECEDING) AS trailing_amt,
       CAST(count(*) OVER (by_month RANGE 4 PRECEDING) AS INTEGER) AS n_months,
       max(month_amt) OVER (by_month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS prev_month_amt,
       max(month_amt) OVER (by_month RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS prev_year_amt
FROM (
  SELECT func_id, country_cd, CAST(date_trunc('month', year_month) AS DATE) AS month_start, sum(local_amt) AS month_amt
  FROM usable_amounts GROUP BY ALL
)
WINDOW by_month AS (PARTITION BY func_id, country_cd ORDER BY year(month_start) * 12 + month(month_start))
