WITH {star},
visits AS (
    SELECT DISTINCT user_id, start_time::DATE AS day, min(start_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM timed_events
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT activity_date, count(*) FILTER (day = activity_date) AS daily_users,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
    count(*) FILTER (first_day = activity_date) AS new_users
FROM (SELECT DISTINCT day AS activity_date FROM visits) JOIN visits ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
