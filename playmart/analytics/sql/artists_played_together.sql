WITH {star},
members AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist FROM listens WHERE user_id IS NOT NULL AND session_id IS NOT NULL)
)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS shared_sessions, a.sessions AS sessions_a,
    b.sessions AS sessions_b, count(*) / sqrt(a.sessions * b.sessions) AS cosine
FROM members AS a JOIN members AS b USING (user_id, session_id)
WHERE a.artist < b.artist
GROUP BY a.artist, b.artist, a.sessions, b.sessions
HAVING count(*) >= 3
