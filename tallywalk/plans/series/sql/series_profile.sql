SELECT func_id, country_cd,
       count(*) AS n_rows,
       count(*) - count(year_month) AS n_undated,
       count(*) - count(finite) AS n_no_amount,
       count(DISTINCT year_month) AS n_dates,
       count(year_month) FILTER (n_same_date > 1) AS n_tied,
       min(year_month) AS first_date, max(year_month) AS last_date,
       min(finite) AS min_amt, max(finite) AS max_amt, sum(finite) AS total_amt
FROM (
  SELECT *, CASE WHEN isfinite(local_amt) THEN local_amt END AS finite,
         count(*) OVER (PARTITION BY func_id, country_cd, year_month) AS n_same_date
  FROM series_amounts
)
GROUP BY ALL
