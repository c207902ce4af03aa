SELECT reporting_dt,
       count(*) FILTER (is_sound) AS n_rows,
       count(DISTINCT transaction_id) FILTER (is_sound) AS n_ids,
       count(*) FILTER (is_sound AND transaction_cd IS NULL) AS n_without_code,
       min(transaction_id) FILTER (is_sound) AS min_id,
       max(transaction_id) FILTER (is_sound) AS max_id,
       count(*) FILTER (NOT is_sound) AS n_rejected
FROM transaction_fields
GROUP BY ALL
