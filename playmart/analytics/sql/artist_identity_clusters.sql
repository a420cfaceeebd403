WITH RECURSIVE billings AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name FROM song_catalog WHERE artist_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.artist_id AS source, b.artist_id AS target FROM billings AS a JOIN billings AS b USING (name)
),
reachable(artist_id, other) AS (
    SELECT artist_id, artist_id FROM billings
    UNION SELECT artist_id, target FROM reachable JOIN links ON source = other
)
SELECT reachable.artist_id, min(other) AS cluster_id, count(DISTINCT other) AS id_count,
    count(DISTINCT name) AS name_count
FROM reachable JOIN billings ON billings.artist_id = other
GROUP BY reachable.artist_id
