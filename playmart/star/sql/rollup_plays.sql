WITH {star}
SELECT (4 - bit_count(grouping(year, month, day, hour)))::INT AS depth, year, month, day, hour, count(*) AS play_count
FROM songplays JOIN times USING (start_time)
GROUP BY ROLLUP (year, month, day, hour)
HAVING count(*) > 0
