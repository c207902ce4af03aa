SELECT reporting_dt, count(*) AS n_lines, count(transaction_id) AS n_with_id
FROM transaction_fields
WHERE regexp_matches(line, '[^\x00-\x20]')
GROUP BY ALL
