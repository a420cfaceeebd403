WITH {star},
counts AS (SELECT artist_id, count(DISTINCT event_id) AS play_count FROM plays GROUP BY artist_id)
SELECT row_number() OVER (ORDER BY play_count DESC, artist_id)::INT AS rank, artist_id, artist_name, play_count
FROM counts JOIN first_names USING (artist_id)
QUALIFY rank <= 10
