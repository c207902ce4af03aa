SELECT *, quantile_disc(gap_days, 0.5) OVER (PARTITION BY func_id, country_cd) AS usual_days
FROM (
  SELECT func_id, country_cd,
         lag(year_month) OVER (PARTITION BY func_id, country_cd ORDER BY year_month) AS date_before,
         year_month AS date_after,
         CAST(date_after - date_before AS INTEGER) AS gap_days
  FROM (SELECT DISTINCT func_id, country_cd, year_month FROM series_amounts WHERE year_month IS NOT NULL)
)
QUALIFY gap_days > 3 * usual_days
