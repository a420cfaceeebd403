WITH {star}
SELECT grouping(level, weekday, location)::INT AS rolled_up, level, weekday, location,
    count(*) AS play_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, dayofweek(start_time)::INT AS weekday FROM songplays)
GROUP BY CUBE (level, weekday, location)
HAVING count(*) > 0
