WITH {star}
SELECT * FROM users
