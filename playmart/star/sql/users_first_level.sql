SELECT DISTINCT user_id, first_name, last_name, gender, min(level) OVER (PARTITION BY user_id) AS level
FROM listen_events
WHERE user_id IS NOT NULL
