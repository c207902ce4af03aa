SELECT * EXCLUDE (pos), count(*) AS n_lines FROM description_lines GROUP BY ALL
