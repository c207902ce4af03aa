SELECT * REPLACE (CAST(report_line AS INTEGER) AS report_line) FROM numbered_report WHERE report_line <= 100
