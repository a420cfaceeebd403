WITH {star}
SELECT date_trunc('hour', start_time) AS hour_start, level, count(*) AS play_count,
    count(DISTINCT user_id) AS user_count
FROM plays
WHERE start_time IS NOT NULL
GROUP BY ALL
