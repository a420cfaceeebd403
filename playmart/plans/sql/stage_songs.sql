WITH {delivery}
SELECT * FROM staged_songs
