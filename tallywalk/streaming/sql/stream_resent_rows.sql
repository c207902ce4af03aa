SELECT row_id, year_month, func_id, country_cd, local_amt,
       first_value(row_id) OVER copies AS original_row_id,
       (epoch_us(loaded_at) - epoch_us(first_value(loaded_at) OVER copies)) // 1000000 AS delay_seconds
FROM usable_amounts
WINDOW copies AS (PARTITION BY year_month, func_id, country_cd, local_amt ORDER BY loaded_at, row_id)
QUALIFY row_id <> original_row_id
