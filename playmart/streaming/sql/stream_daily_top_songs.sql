WITH {star},
counts AS (
    SELECT start_time::DATE AS play_date, song_id, count(*) AS play_count
    FROM plays
    WHERE start_time IS NOT NULL
    GROUP BY ALL
)
SELECT play_date, row_number() OVER (PARTITION BY play_date ORDER BY play_count DESC, song_id)::INT AS rank,
    song_id, play_count
FROM counts
QUALIFY rank <= 10
