SELECT transaction_id,
       nullif(transaction_name, '') AS transaction_name,
       nullif(transaction_desc, '') AS transaction_desc,
       nullif(transaction_cd, '') AS transaction_cd,
       reporting_dt
FROM transaction_fields
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reporting_dt DESC NULLS LAST, line_id DESC) = 1
