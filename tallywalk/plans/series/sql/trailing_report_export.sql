SELECT * FROM numbered_report
