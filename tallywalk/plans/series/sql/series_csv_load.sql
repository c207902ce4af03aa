SELECT * FROM data_lines
