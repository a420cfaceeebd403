WITH {star},
dimensions(dimension, key_column, held_keys, played_keys) AS (
    SELECT 'users', 'user_id', list(user_id::VARCHAR), (SELECT list(user_id::VARCHAR) FROM songplays) FROM users
    UNION ALL
    SELECT 'songs', 'song_id', list(song_id), (SELECT list(song_id) FROM songplays) FROM songs
    UNION ALL
    SELECT 'artists', 'artist_id', list(artist_id), (SELECT list(artist_id) FROM songplays) FROM artists
    UNION ALL
    SELECT 'time', 'start_time', list(start_time::VARCHAR), (SELECT list(start_time::VARCHAR) FROM songplays) FROM times
),
held AS (SELECT *, count(*) AS holders FROM (SELECT dimension, unnest(held_keys) AS key FROM dimensions) GROUP BY ALL),
played AS (SELECT dimension, unnest(played_keys) AS key, true AS play FROM dimensions)
SELECT dimension, key_column, count(play) AS play_count, count(play) - count(key) AS keyless_plays,
    count(key) - count(holders) AS orphan_plays, count(*) FILTER (holders > 1) AS multiplied_plays
FROM dimensions LEFT JOIN played USING (dimension) LEFT JOIN held USING (dimension, key)
GROUP BY ALL
