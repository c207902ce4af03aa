SELECT * EXCLUDE (loaded_at) FROM usable_amounts ORDER BY local_amt DESC, row_id LIMIT 100
