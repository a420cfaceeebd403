WITH {star}
SELECT DISTINCT artist_id, min(name) OVER (PARTITION BY artist_id) AS name, location, latitude, longitude
FROM artists
