SELECT DISTINCT col_name, lower(col_name) AS lower_label FROM table_descriptions
