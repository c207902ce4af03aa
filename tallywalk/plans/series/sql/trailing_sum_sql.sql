SELECT * FROM five_row_sums
