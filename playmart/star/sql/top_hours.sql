WITH {star}
SELECT try_cast(label AS INT) AS hour_of_day, value AS play_count FROM report_sections WHERE section = 'top_hours'
