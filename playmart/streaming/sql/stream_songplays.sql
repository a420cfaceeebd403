WITH {delivery}
SELECT file_path, line_no, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM delivered_events JOIN song_catalog ON artist = artist_name AND song = title
