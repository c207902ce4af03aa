SELECT *, day_amt / weekday_factor AS adjusted_amt
FROM (
  SELECT *, CASE WHEN sum(day_amt) OVER weekday >= 0.005 AND sum(trend_amt) OVER weekday >= 0.005
                 THEN sum(day_amt) OVER weekday / sum(trend_amt) OVER weekday END AS weekday_factor
  FROM (
    SELECT *, avg(day_amt) OVER (PARTITION BY func_id, country_cd ORDER BY year_month
                                 RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING) AS trend_amt
    FROM (SELECT func_id, country_cd, year_month, sum(local_amt) AS day_amt FROM series_amounts
          WHERE year_month IS NOT NULL AND isfinite(local_amt) GROUP BY ALL)
  )
  WINDOW weekday AS (PARTITION BY func_id, country_cd, dayofweek(year_month))
)
