SELECT row_id, year_month, func_id, country_cd, local_amt,
       CAST(prior_sum AS DOUBLE) / 4 AS prior_avg, CAST(cents AS DOUBLE) / prior_avg AS ratio
FROM (
  SELECT *, count(*) OVER frame AS n_before, sum(cents) OVER frame AS prior_sum
  FROM (SELECT *, CAST(CAST(local_amt AS VARCHAR) AS DECIMAL(30, 2)) AS cents FROM usable_amounts)
  WINDOW frame AS (
    PARTITION BY func_id, country_cd ORDER BY year_month, row_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
WHERE n_before = 4 AND prior_sum > 0 AND 4 * cents > 5 * prior_sum
