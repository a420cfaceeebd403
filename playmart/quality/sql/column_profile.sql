WITH declared AS (
    SELECT 'listen_events' AS table_name, column_name FROM (DESCRIBE listen_events)
    UNION ALL SELECT 'song_catalog', column_name FROM (DESCRIBE song_catalog)
),
cells AS (
    SELECT 'listen_events' AS table_name, column_name, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listen_events)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_catalog', column_name, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_catalog)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
held AS (
    SELECT table_name, column_name, count(*) AS holders,
        if(text = '-0.0' AND column_name IN ('length', 'duration', 'artist_latitude', 'artist_longitude'), '0.0', text)
            AS value
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(holders), 0)::BIGINT AS row_count,
    coalesce(max(holders) FILTER (value IS NULL), 0) AS null_count,
    coalesce(max(holders) FILTER (value = ''), 0) AS empty_count, count(value) AS distinct_count,
    coalesce(max(holders) FILTER (value IS NOT NULL), 0) AS top_value_count
FROM declared LEFT JOIN held USING (table_name, column_name)
GROUP BY ALL
