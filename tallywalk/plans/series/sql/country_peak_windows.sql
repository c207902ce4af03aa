SELECT country_cd,
       CAST(row_number() OVER (
         PARTITION BY country_cd ORDER BY peak_amt DESC, func_id NULLS FIRST) AS INTEGER) AS place,
       func_id, peak_date, peak_amt
FROM (
  SELECT *
  FROM (
    SELECT func_id, country_cd, year_month AS peak_date,
           round(sum(day_amt) OVER (
             PARTITION BY func_id, country_cd ORDER BY year_month RANGE INTERVAL 4 DAY PRECEDING), 2) AS peak_amt
    FROM daily_totals
  )
  QUALIFY row_number() OVER (PARTITION BY func_id, country_cd ORDER BY peak_amt DESC, peak_date) = 1
)
QUALIFY place <= 3
