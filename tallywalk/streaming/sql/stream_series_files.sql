SELECT func_id, country_cd, year_month, count(*) AS n_rows, count(local_amt) AS n_amounts, sum(local_amt) AS day_amt
FROM data_lines
WHERE year_month IS NOT NULL
GROUP BY ALL
