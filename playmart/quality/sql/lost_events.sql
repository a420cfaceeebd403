WITH {star},
sessions AS (
    SELECT min(start_time)::DATE AS start_date, max(item_in_session)::BIGINT + 1 AS sent,
        sent - count(DISTINCT item_in_session) AS lost
    FROM timed_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session >= 0
    GROUP BY user_id, session_id
)
SELECT start_date, count(*) AS session_count, count(*) FILTER (lost > 0) AS incomplete_sessions,
    sum(sent)::BIGINT AS sent_count, sum(lost)::BIGINT AS lost_count
FROM sessions
GROUP BY start_date
