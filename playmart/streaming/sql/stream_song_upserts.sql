WITH {delivery}
SELECT staged_songs.* EXCLUDE (file_path), file_path, modified_at, count(*) OVER (PARTITION BY song_id) AS version_count
FROM staged_songs JOIN song_files USING (file_path)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC) = 1
