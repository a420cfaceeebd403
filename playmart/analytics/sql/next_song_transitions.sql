WITH {star},
neighbours AS (
    SELECT artist, song, lead(artist) OVER session AS next_artist, lead(song) OVER session AS next_song
    FROM listens
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW session AS (PARTITION BY user_id, session_id ORDER BY ts, event_id)
)
SELECT artist, song,
    row_number() OVER (PARTITION BY artist, song ORDER BY count(*) DESC, next_artist, next_song)::INT AS rank,
    next_artist, next_song, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS share
FROM neighbours
WHERE artist <> next_artist OR song <> next_song
GROUP BY artist, song, next_artist, next_song
QUALIFY rank <= 3
