SELECT c.func_id, c.country_cd, c.year_month,
       coalesce(d.n_rows, 0) AS n_rows,
       coalesce(d.day_amt, 0) AS day_amt,
       coalesce(sum(d.day_amt) OVER (by_date ROWS 4 PRECEDING), 0) AS trailing_amt,
       CAST(c.year_month - max(d.year_month) OVER by_date AS INTEGER) AS days_since_data
FROM (
  SELECT func_id, country_cd,
         CAST(unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 DAY)) AS DATE) AS year_month
  FROM daily_totals GROUP BY func_id, country_cd
) c
LEFT JOIN daily_totals d
  ON c.func_id IS NOT DISTINCT FROM d.func_id AND c.country_cd IS NOT DISTINCT FROM d.country_cd
 AND c.year_month = d.year_month
WINDOW by_date AS (PARTITION BY c.func_id, c.country_cd ORDER BY c.year_month)
