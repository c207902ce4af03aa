WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY func_id, country_cd, year_month, local_amt ORDER BY loaded_at, row_id) AS n
  FROM usable_amounts
)
SELECT r.row_id, r.year_month, r.func_id, r.country_cd, r.local_amt, o.row_id AS original_row_id
FROM ranked r
JOIN ranked o
  ON o.func_id IS NOT DISTINCT FROM r.func_id AND o.country_cd IS NOT DISTINCT FROM r.country_cd
 AND o.year_month = r.year_month AND o.local_amt = -r.local_amt AND o.n = r.n
WHERE r.local_amt < 0
