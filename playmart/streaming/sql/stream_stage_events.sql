WITH {delivery}
SELECT file_path, count(*) - count(fault) AS staged_count, count(fault) AS rejected_count,
    min(ts) AS min_ts, max(ts) AS max_ts
FROM verdicts LEFT JOIN staged_events USING (file_path, line_no)
WHERE source = 'logs'
GROUP BY file_path
