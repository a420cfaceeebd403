WITH {star},
audited(table_name, key_column, keys) AS (
    SELECT 'staging_events_table', 'event_id', list(event_id::VARCHAR) FROM listen_events
    UNION ALL SELECT 'staging_songs_table', 'song_id', list(song_id) FROM song_catalog
    UNION ALL SELECT 'songplays', 'songplay_id', list(songplay_id::VARCHAR) FROM songplays
    UNION ALL SELECT 'users', 'user_id', list(user_id::VARCHAR) FROM users
    UNION ALL SELECT 'songs', 'song_id', list(song_id) FROM songs
    UNION ALL SELECT 'artists', 'artist_id', list(artist_id) FROM artists
    UNION ALL SELECT 'time', 'start_time', list(start_time::VARCHAR) FROM times
),
held AS (SELECT *, count(*) AS holders FROM (SELECT table_name, unnest(keys) AS key FROM audited) GROUP BY ALL)
SELECT table_name, key_column, coalesce(max(holders) FILTER (key IS NULL), 0) AS null_keys, count(key) AS distinct_keys,
    count(key) FILTER (holders > 1) AS repeated_keys,
    coalesce(max(holders) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM audited LEFT JOIN held USING (table_name)
GROUP BY ALL
