usable_amounts AS (
  SELECT * FROM series_amounts WHERE year_month IS NOT NULL AND isfinite(local_amt)
),
daily_totals AS (
  SELECT func_id, country_cd, year_month, count(*) AS n_rows, sum(local_amt) AS day_amt
  FROM usable_amounts GROUP BY ALL
),
line_fields AS (
  SELECT *, line_no <> 1 AND trim(line, ' ') <> '' AS is_data,
         [regexp_replace(piece, '(?s)^"(.*)"$', '\1') FOR piece IN string_split(line, ';')] AS f
  FROM (SELECT DISTINCT file_id, line_no, line FROM series_lines)
),
typed_lines AS (
  SELECT file_id, line_no, line, is_data,
         CASE WHEN regexp_full_match(f[1], '[0-9]{8}') AND f[1] NOT LIKE '0000%'
              THEN CAST(try_strptime(f[1], '%Y%m%d') AS DATE) END AS year_month,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS func_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS country_cd,
         CASE WHEN regexp_full_match(f[4], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS local_amt,
         CASE WHEN len(f) <> 4 THEN 'field_count'
              WHEN f[1] <> '' AND year_month IS NULL THEN 'year_month'
              WHEN f[2] <> '' AND func_id IS NULL THEN 'func_id'
              WHEN f[3] <> '' AND country_cd IS NULL THEN 'country_cd'
              WHEN f[4] <> '' AND local_amt IS NULL THEN 'local_amt' END AS problem
  FROM line_fields
),
data_lines AS (
  SELECT file_id, line_no, year_month, func_id, country_cd, local_amt, problem FROM typed_lines WHERE is_data
),
five_row_sums AS (
  SELECT row_id, year_month, func_id, country_cd, local_amt,
         sum(local_amt) OVER (
           PARTITION BY func_id, country_cd ORDER BY year_month NULLS FIRST, row_id ROWS 4 PRECEDING) AS trailing_amt
  FROM series_amounts
),
numbered_report AS (
  SELECT row_number() OVER (
           ORDER BY func_id NULLS FIRST, country_cd NULLS FIRST, year_month NULLS FIRST, row_id) AS report_line, *
  FROM five_row_sums
),
order_series AS (
  SELECT o_orderkey AS row_id,
         CAST(o_orderdate AS DATE) AS year_month,
         TRY_CAST(regexp_extract(o_orderpriority, '^[0-9]') AS INTEGER) AS func_id,
         CAST(c_nationkey AS INTEGER) AS country_cd,
         o_totalprice AS local_amt
  FROM orders JOIN customer ON o_custkey = c_custkey
)
