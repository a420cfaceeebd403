WITH {star}
SELECT floor(artist_latitude / 5)::INT * 5 AS cell_latitude, floor(artist_longitude / 5)::INT * 5 AS cell_longitude,
    count(*) AS play_count, count(DISTINCT artist_id) AS artist_count, count(DISTINCT user_id) AS user_count
FROM plays
WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
GROUP BY ALL
