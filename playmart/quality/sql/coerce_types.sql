WITH {delivery}
SELECT source, name AS column_name,
    CASE
        WHEN text IS NULL THEN 'missing' WHEN text = '' THEN 'empty' WHEN reason IS NULL THEN 'converted' ELSE 'invalid'
    END AS outcome,
    count(*) AS value_count
FROM records
JOIN declared USING (source)
LEFT JOIN cells USING (source, file_path, line_no, name)
WHERE object IS NOT NULL AND declared.type <> 'text'
GROUP BY ALL
