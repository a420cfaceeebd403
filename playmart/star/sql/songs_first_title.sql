SELECT DISTINCT song_id, min(title) OVER (PARTITION BY song_id) AS title, artist_id, year, duration
FROM song_catalog
