SELECT * FROM series_amounts
