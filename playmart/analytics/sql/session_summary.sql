SELECT user_id, session_id, count(*) AS event_count, count(artist) FILTER (song IS NOT NULL) AS listen_count,
    count(DISTINCT artist) FILTER (song IS NOT NULL) AS artist_count, min(ts) AS first_ts, max(ts) AS last_ts,
    first(page ORDER BY ts, event_id) FILTER (ts IS NOT NULL) AS first_page,
    last(page ORDER BY ts, event_id) FILTER (ts IS NOT NULL) AS last_page
FROM listen_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_id, session_id
