WITH {star}
SELECT * FROM times
