SELECT DISTINCT col_name, replace(lower(col_name), ' ', '') AS compact_label FROM table_descriptions
