SELECT file_id,
       count(*) AS n_lines,
       any_value(n_rows) - count(*) AS n_repeated,
       greatest(max(line_no), 0) - count(*) FILTER (line_no >= 1) AS n_missing,
       bool_or(line_no = 1 AND lower(regexp_replace(line, '^\x{FEFF}', '')) IN (
         'yearmonth;func_id;country_cd;local_amt', 'ym;func_id;country_cd;local_amt')) AS header_ok,
       count(*) FILTER (is_data) AS n_data_lines,
       count(problem) FILTER (is_data) AS n_bad_lines,
       min(year_month) FILTER (is_data) AS first_date,
       max(year_month) FILTER (is_data) AS last_date
FROM typed_lines JOIN (SELECT file_id, count(*) AS n_rows FROM series_lines GROUP BY ALL) USING (file_id)
GROUP BY file_id
