WITH {star}
SELECT year, month, level, hour, count(*) AS play_count
FROM songplays JOIN times USING (start_time)
WHERE level IN ('free', 'paid') AND weekday IN (0, 6) AND hour >= 18
GROUP BY year, month, level, hour
