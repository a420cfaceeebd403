WITH {delivery},
latest AS (
    SELECT staged_songs.* EXCLUDE (file_path)
    FROM staged_songs JOIN song_files USING (file_path)
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC) = 1
)
SELECT *, if(song_id IN (SELECT song_id FROM song_catalog), 'replace', 'insert') AS action FROM latest
UNION ALL
SELECT *, 'keep' FROM song_catalog WHERE song_id NOT IN (SELECT song_id FROM latest)
