SELECT run_ms, lower(col_name) AS column_name, count(*) AS n_columns,
       CAST(sum(count(*)) OVER (PARTITION BY run_ms) AS BIGINT) AS n_total
FROM listed_columns
GROUP BY 1, 2
QUALIFY 500 * n_columns >= n_total
