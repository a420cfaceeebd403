WITH {star},
offered_artists AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog
),
counts(table_name, column_name, row_count, filled) AS (
    SELECT 'staging_events_table', 'event_id', count(*), count(event_id) FROM listen_events
    UNION ALL SELECT 'staging_songs_table', 'song_id', count(*), count(song_id) FROM song_catalog
    UNION ALL SELECT 'songplays', 'songplay_id', count(*), count(songplay_id) FROM songplays
    UNION ALL SELECT 'songs', 'song_id', count(*), count(song_id) FROM songs
    UNION ALL SELECT 'artists', 'artist_id', count(*), count(artist_id) FROM offered_artists
    UNION ALL SELECT 'time', 'start_time', count(*), count(start_time) FROM (SELECT DISTINCT start_time FROM songplays)
)
SELECT table_name, column_name, row_count, row_count - filled AS violations FROM counts
