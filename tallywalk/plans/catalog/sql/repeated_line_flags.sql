SELECT * EXCLUDE (pos), if(count(*) = 1, 'N', 'Y') AS is_repeated FROM description_lines GROUP BY ALL
