SELECT country_cd, CAST(CAST(loaded_at AS DATE) - year_month AS INTEGER) AS days_late, count(*) AS n_rows,
       sum(n_rows) OVER (country ORDER BY days_late) / sum(n_rows) OVER country AS share_known
FROM series_amounts
WHERE year_month IS NOT NULL
GROUP BY 1, 2
WINDOW country AS (PARTITION BY country_cd)
