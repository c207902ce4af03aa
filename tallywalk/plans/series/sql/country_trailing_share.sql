SELECT func_id, country_cd, year_month,
       sum(day_amt) OVER (
         PARTITION BY func_id, country_cd ORDER BY year_month RANGE INTERVAL 4 DAY PRECEDING) AS series_amt,
       sum(day_amt) OVER (PARTITION BY country_cd ORDER BY year_month RANGE INTERVAL 4 DAY PRECEDING) AS country_amt,
       CASE WHEN abs(country_amt) >= 0.005 THEN series_amt / country_amt END AS share
FROM daily_totals
