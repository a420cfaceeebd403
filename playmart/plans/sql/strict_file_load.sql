WITH {delivery}
SELECT file_path, count(*) AS line_count, count(fault) AS bad_lines,
    min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line, count(fault) = 0 AS loaded,
    if(count(fault) = 0, count(record), 0) AS rows_loaded
FROM log_lines LEFT JOIN (SELECT * FROM verdicts WHERE source = 'logs') USING (file_path, line_no)
GROUP BY file_path
