WITH {star}
SELECT artist, song, count(*) AS listen_count, count(DISTINCT user_id) AS user_count,
    EXISTS (SELECT * FROM song_catalog WHERE artist_name = artist) AS artist_known
FROM listens ANTI JOIN song_catalog ON artist = artist_name AND song = title
GROUP BY artist, song
