WITH {star}
SELECT location, row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id)::INT AS rank,
    artist_id, artist_name, count(*) AS play_count, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM songplays JOIN first_names USING (artist_id)
WHERE location IS NOT NULL
GROUP BY location, artist_id, artist_name
QUALIFY rank <= 3
