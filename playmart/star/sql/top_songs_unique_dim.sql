WITH {star},
counts AS (SELECT song_id, count(DISTINCT event_id) AS play_count FROM plays GROUP BY song_id)
SELECT row_number() OVER (ORDER BY play_count DESC, song_id)::INT AS rank, song_id, title AS song_title, play_count
FROM counts JOIN first_titles USING (song_id)
QUALIFY rank <= 10
