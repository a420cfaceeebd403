WITH {star},
held_back(table_name, rejected_count) AS (
    SELECT 'artists', count(*)
    FROM (
        SELECT DISTINCT artist_name, artist_location, artist_latitude, artist_longitude
        FROM song_catalog
        WHERE artist_id IS NULL
    )
    UNION ALL SELECT 'time', least(count(*), 1) FROM songplays WHERE start_time IS NULL
)
SELECT table_name, row_count, coalesce(rejected_count, 0) AS rejected_count
FROM table_counts LEFT JOIN held_back USING (table_name)
WHERE position > 2
