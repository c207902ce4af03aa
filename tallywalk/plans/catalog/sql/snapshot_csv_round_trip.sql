SELECT * FROM description_lines
