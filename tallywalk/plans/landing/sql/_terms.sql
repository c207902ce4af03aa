transaction_fields AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS transaction_id,
         nullif(f[2], '\N') AS transaction_name,
         nullif(f[3], '\N') AS transaction_desc,
         nullif(f[4], '\N') AS transaction_cd,
         reporting_dt, line_id, line,
         transaction_id IS NOT NULL AND coalesce(length(transaction_cd), 0) <= 50 AS is_sound
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM transaction_lines)
)
