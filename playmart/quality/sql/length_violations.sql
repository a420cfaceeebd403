-- The outer joins give an empty table one row of nulls, so that its columns are still listed.
WITH cells AS (
    SELECT 'listen_events' AS table_name, column_name, text
    FROM (FROM (SELECT 1) LEFT JOIN listen_events ON true) UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (
            artist, auth, first_name, gender, last_name, level, location, method, page, song, user_agent
        )
    )
    UNION ALL
    SELECT 'song_catalog', column_name, text
    FROM (FROM (SELECT 1) LEFT JOIN song_catalog ON true) UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (song_id, artist_id, artist_location, artist_name, title)
    )
),
limited AS (
    SELECT *,
        CASE
            WHEN column_name = 'gender' THEN 8
            WHEN column_name IN ('level', 'method') THEN 16
            WHEN column_name = 'page' THEN 32
            WHEN column_name IN ('first_name', 'last_name') THEN 128
            WHEN column_name IN ('artist_name', 'artist_location') THEN 1024
            ELSE 256
        END AS byte_limit
    FROM cells
)
SELECT table_name, column_name, byte_limit, max(strlen(text))::INT AS max_bytes,
    count(*) FILTER (strlen(text) > byte_limit) AS violations
FROM limited
GROUP BY ALL
