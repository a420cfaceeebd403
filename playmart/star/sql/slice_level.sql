WITH {star}
SELECT artist_id, count(*) AS play_count, count(DISTINCT user_id) AS user_count
FROM songplays
WHERE level = 'paid'
GROUP BY artist_id
