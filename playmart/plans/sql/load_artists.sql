WITH {star}
SELECT * FROM artists
