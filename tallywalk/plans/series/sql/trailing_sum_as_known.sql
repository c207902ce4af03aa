SELECT a.row_id, a.year_month, a.func_id, a.country_cd,
       sum(b.local_amt) FILTER (b.loaded_at <= a.loaded_at) AS known_amt,
       sum(b.local_amt) AS final_amt,
       count(*) FILTER (b.loaded_at > a.loaded_at) AS n_later
FROM (SELECT *, year_month - unnest([0, 1, 2, 3, 4]) AS frame_day FROM usable_amounts) a
JOIN usable_amounts b
  ON a.func_id IS NOT DISTINCT FROM b.func_id AND a.country_cd IS NOT DISTINCT FROM b.country_cd
 AND a.frame_day = b.year_month
GROUP BY ALL
