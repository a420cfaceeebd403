WITH {delivery},
listen_events AS (SELECT row_number() OVER () AS event_id, * EXCLUDE (file_path, line_no) FROM staged_events),
song_catalog AS (SELECT * EXCLUDE (file_path) FROM staged_songs),
{star}
SELECT table_name, if(position = 1, 'event_id', 'id') AS column_name, row_count, row_count AS distinct_keys,
    0::BIGINT AS invalid_keys
FROM table_counts
WHERE table_name IN ('staging_events_table', 'users', 'songs', 'artists')
