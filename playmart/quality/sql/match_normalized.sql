WITH {star},
unmatched AS (
    SELECT artist, song, count(*) AS listen_count
    FROM listens ANTI JOIN song_catalog ON artist = artist_name AND song = title
    GROUP BY artist, song
)
SELECT artist, song, min(song_id) AS song_id, count(DISTINCT song_id) AS candidates, listen_count
FROM unmatched JOIN song_catalog
    ON trim(regexp_replace(lower(nfc_normalize(artist)), '[ \t\r\n]+', ' ', 'g'), ' ')
        = trim(regexp_replace(lower(nfc_normalize(artist_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
    AND trim(regexp_replace(lower(nfc_normalize(song)), '[ \t\r\n]+', ' ', 'g'), ' ')
        = trim(regexp_replace(lower(nfc_normalize(title)), '[ \t\r\n]+', ' ', 'g'), ' ')
GROUP BY artist, song, listen_count
