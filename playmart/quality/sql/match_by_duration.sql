WITH {star}
SELECT event_id, song_id, artist_id, count(DISTINCT song_id) OVER (PARTITION BY event_id) AS candidates
FROM plays
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY if(isfinite(length - duration), abs(length - duration), NULL), song_id, artist_id
) = 1
