SELECT transaction_id, transaction_name, transaction_desc, transaction_cd, reporting_dt
FROM transaction_fields
WHERE is_sound
