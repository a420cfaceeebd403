SELECT user_id, last(level ORDER BY ts, event_id) AS level, max(ts) AS last_ts,
    min(ts) FILTER (level = 'paid') AS first_paid_ts, count(*) AS event_count
FROM listen_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
GROUP BY user_id
