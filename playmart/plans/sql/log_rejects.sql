WITH {delivery}
SELECT file_path, line_no, fault[1] AS reason, fault[2] AS column_name, record AS line
FROM verdicts
WHERE source = 'logs' AND fault IS NOT NULL
