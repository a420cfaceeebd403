WITH {delivery}, {star},
all_plays AS (
    SELECT start_time, song_id, false AS added FROM songplays
    UNION ALL
    SELECT start_time, song_id, true FROM delivered_events JOIN song_catalog ON artist = artist_name AND song = title
)
SELECT start_time::DATE AS play_date, song_id, count(*) AS play_count, count(*) FILTER (added) AS added_count
FROM all_plays
WHERE start_time IS NOT NULL
GROUP BY ALL
