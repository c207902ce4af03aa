SELECT *, sum(local_amt) OVER (
            PARTITION BY func_id, country_cd ORDER BY year_month NULLS FIRST, row_id ROWS 4 PRECEDING) AS trailing_amt
FROM order_series
