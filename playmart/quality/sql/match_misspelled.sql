WITH {star},
unmatched AS (
    SELECT artist, song, count(*) AS listen_count
    FROM listens ANTI JOIN song_catalog ON artist = artist_name AND song = title
    GROUP BY ALL
),
candidates AS (
    SELECT *, array_to_string(list_distinct(string_split(song || title, '')), '') AS letters
    FROM unmatched JOIN song_catalog ON artist = artist_name
    WHERE abs(length(song) - length(title)) <= 2
),
measured AS (
    -- DuckDB counts edits in bytes, so the letters of each pair are first replaced by letters of one byte.
    SELECT *, levenshtein(translate(song, letters, plain), translate(title, letters, plain))::INT AS distance
    FROM (SELECT *, array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS plain FROM candidates)
)
SELECT artist, song, song_id, title, distance, listen_count
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, title, song_id) = 1
