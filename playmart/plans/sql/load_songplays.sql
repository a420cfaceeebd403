WITH {star}
SELECT * FROM songplays
