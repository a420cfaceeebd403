WITH {star},
marked AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS opens
    FROM timed_events
    WHERE user_id IS NOT NULL AND level IS NOT NULL AND start_time IS NOT NULL
),
runs AS (
    SELECT user_id, version, level, min(start_time) AS valid_from, count(*) AS event_count
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts, event_id)::INT AS version FROM marked)
    GROUP BY user_id, version, level
)
SELECT user_id, version, level, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current, event_count
FROM runs
