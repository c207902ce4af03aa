SELECT run_ms, coalesce(layout, '') AS layout, count(*) AS n_tables, count(DISTINCT owner) AS n_databases,
       count(*) / sum(count(*)) OVER (PARTITION BY run_ms) AS share
FROM described
WHERE n_columns > 0 AND detail['Type'] IS DISTINCT FROM 'VIEW'
GROUP BY 1, 2
