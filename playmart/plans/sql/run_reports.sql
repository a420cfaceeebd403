WITH {star}
SELECT * FROM report_sections
