SELECT transaction_id, transaction_name, transaction_desc, left(transaction_cd, 50) AS transaction_cd, reporting_dt
FROM transaction_fields
