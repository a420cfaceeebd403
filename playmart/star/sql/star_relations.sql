timed_events AS (
    SELECT *,
        CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(ts // 1000 * 1000000) END
            AS start_time
    FROM listen_events
),
listens AS (SELECT * FROM timed_events WHERE artist IS NOT NULL AND song IS NOT NULL),
plays AS (SELECT * FROM timed_events JOIN song_catalog ON artist = artist_name AND song = title),
songplays AS (
    SELECT event_id AS songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM plays
),
users AS (SELECT user_id, first_name, last_name, gender, level FROM listen_events),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog
    WHERE artist_id IS NOT NULL
),
times AS (
    SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day, week(start_time)::INT AS week,
        month(start_time)::INT AS month, year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
    FROM (SELECT DISTINCT start_time FROM plays WHERE start_time IS NOT NULL)
),
table_counts(position, table_name, row_count) AS (
    SELECT 1, 'staging_events_table', count(*) FROM listen_events
    UNION ALL SELECT 2, 'staging_songs_table', count(*) FROM song_catalog
    UNION ALL SELECT 3, 'songplays', count(*) FROM songplays
    UNION ALL SELECT 4, 'users', count(*) FROM users
    UNION ALL SELECT 5, 'songs', count(*) FROM songs
    UNION ALL SELECT 6, 'artists', count(*) FROM artists
    UNION ALL SELECT 7, 'time', count(*) FROM times
),
table_rows(table_name, content, rejected) AS (
    SELECT 'staging_events_table', to_json(one), false FROM listen_events AS one
    UNION ALL SELECT 'staging_songs_table', to_json(one), false FROM song_catalog AS one
    UNION ALL SELECT 'songplays', to_json(one), false FROM songplays AS one
    UNION ALL SELECT 'users', to_json(one), false FROM users AS one
    UNION ALL SELECT 'songs', to_json(one), false FROM songs AS one
    UNION ALL SELECT DISTINCT 'artists',
        to_json((artist_id, artist_name, artist_location, artist_latitude + 0.0, artist_longitude + 0.0)),
        artist_id IS NULL
    FROM song_catalog
    UNION ALL SELECT DISTINCT 'time', to_json(start_time), start_time IS NULL FROM songplays
),
labelled_plays(section, label, hour) AS (
    SELECT 'top_songs', title, NULL FROM songplays JOIN songs USING (song_id)
    UNION ALL SELECT 'top_hours', hour::VARCHAR, hour FROM songplays JOIN times USING (start_time)
    UNION ALL SELECT 'top_artists', name, NULL FROM songplays JOIN artists USING (artist_id)
),
report_sections AS (
    SELECT section, row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, hour, label)::INT AS position,
        label, count(*) AS value
    FROM labelled_plays
    GROUP BY section, label, hour
    QUALIFY position <= if(section = 'top_hours', 5, 10)
    UNION ALL SELECT 'counts', position, table_name, row_count FROM table_counts
),
first_titles AS (SELECT song_id, min(title) AS title FROM song_catalog GROUP BY song_id),
first_names AS (SELECT artist_id, min(artist_name) AS artist_name FROM song_catalog GROUP BY artist_id)
