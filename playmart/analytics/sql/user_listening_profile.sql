WITH {star},
favourites AS (
    SELECT user_id, artist_id AS top_artist_id
    FROM songplays
    WHERE artist_id IS NOT NULL
    GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT user_id, count(*) AS play_count, count(DISTINCT song_id) AS song_count,
    count(DISTINCT start_time::DATE) AS active_days, min(start_time) AS first_play, max(start_time) AS last_play,
    count(*) FILTER (level = 'paid') / count(*) AS paid_share, top_artist_id
FROM songplays LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, top_artist_id
