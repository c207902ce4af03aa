SELECT * EXCLUDE (loaded_at)
FROM series_amounts
ORDER BY func_id NULLS FIRST, country_cd NULLS FIRST, year_month NULLS FIRST, row_id
