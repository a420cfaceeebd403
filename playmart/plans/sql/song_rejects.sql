WITH {delivery}
SELECT file_path, fault[1] AS reason, fault[2] AS column_name, record AS body
FROM verdicts
WHERE source = 'songs' AND fault IS NOT NULL
