WITH {star},
endings AS (
    SELECT user_id, date_trunc('month', start_time)::DATE AS month, last(level ORDER BY ts, event_id) = 'paid' AS pays
    FROM timed_events
    WHERE user_id IS NOT NULL AND level IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
),
periods AS (
    SELECT *, lag(pays) OVER by_month AS paid_before, lead(month, 1, DATE 'infinity') OVER by_month AS next_month
    FROM endings
    WINDOW by_month AS (PARTITION BY user_id ORDER BY month)
)
SELECT month, count(*) AS active_users, count(*) FILTER (pays AND paid_before IS NULL) AS joined_paying,
    count(*) FILTER (pays AND NOT paid_before) AS upgrades, count(*) FILTER (paid_before AND NOT pays) AS downgrades,
    (SELECT count(*) FROM periods AS p WHERE p.pays AND p.month <= m.month AND m.month < p.next_month) AS paying_users
FROM periods AS m
GROUP BY month
