SELECT func_id, country_cd, year_month + days_after AS window_end, count(*) AS n_rows, sum(local_amt) AS trailing_amt
FROM usable_amounts, unnest([0, 1, 2, 3, 4]) t(days_after)
WHERE CAST(loaded_at AS DATE) - year_month <= 14
GROUP BY ALL
