SELECT year_month AS YearMonth, func_id AS FUNC_ID, country_cd AS COUNTRY_CD, local_amt AS LOCAL_AMT
FROM series_amounts
ORDER BY 2 NULLS FIRST, 3 NULLS FIRST, 1 NULLS FIRST, 4 NULLS FIRST
