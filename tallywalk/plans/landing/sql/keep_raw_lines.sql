SELECT * FROM transaction_lines
