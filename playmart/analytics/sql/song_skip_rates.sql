WITH {star},
single AS (
    SELECT * FROM listens
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist, song, user_id, session_id, ts ORDER BY event_id) = 1
),
followed AS (
    SELECT *, lead(ts::HUGEINT) OVER (PARTITION BY user_id, session_id ORDER BY ts, event_id) - ts AS gap FROM single
)
SELECT artist, song, count(*) AS judged_count, count(*) FILTER (gap < 500 * length) AS skip_count,
    skip_count / judged_count AS skip_rate
FROM followed
WHERE gap IS NOT NULL AND isfinite(length) AND length > 0
GROUP BY artist, song
