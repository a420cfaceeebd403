WITH described AS (
    SELECT artist_name, title, count(*) AS catalog_rows, count(DISTINCT song_id) AS song_ids
    FROM song_catalog
    GROUP BY ALL
)
SELECT artist_name, title, catalog_rows, song_ids, count(*) AS event_count, count(*) * (catalog_rows - 1) AS extra_plays
FROM described JOIN listen_events ON artist = artist_name AND song = title
WHERE catalog_rows > 1
GROUP BY artist_name, title, catalog_rows, song_ids
