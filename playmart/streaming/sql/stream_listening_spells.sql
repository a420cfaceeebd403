WITH {star},
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) > 1800000, true) AS opens
    FROM timed_events
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
    count(*) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS listen_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS spell FROM marked)
GROUP BY user_id, spell
