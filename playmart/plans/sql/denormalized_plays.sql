WITH {star},
latest_users AS (
    SELECT user_id, first_name, last_name, gender
    FROM listen_events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
)
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, title, artist_name, first_name, last_name, gender,
    hour, day, week, month, year, weekday
FROM songplays
LEFT JOIN first_titles USING (song_id)
LEFT JOIN first_names USING (artist_id)
LEFT JOIN latest_users USING (user_id)
LEFT JOIN times USING (start_time)
