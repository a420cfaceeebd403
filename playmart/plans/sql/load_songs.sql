WITH {star}
SELECT * FROM songs
