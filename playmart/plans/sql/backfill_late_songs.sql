WITH {delivery}, {star},
waiting AS (SELECT * FROM timed_events WHERE event_id NOT IN (SELECT songplay_id FROM songplays)),
new_songs AS (SELECT DISTINCT artist_name, title, song_id, artist_id FROM staged_songs)
SELECT event_id AS songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM waiting JOIN new_songs ON artist = artist_name AND song = title
