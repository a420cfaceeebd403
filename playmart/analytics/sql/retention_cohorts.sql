WITH {star},
members AS (
    SELECT user_id, date_trunc('week', make_timestamp(min(registration) // 1000 * 1000000))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM listen_events
    WHERE user_id IS NOT NULL AND registration BETWEEN -62135596800000 AND 253402300799999
    GROUP BY user_id
)
SELECT cohort_week, ((date_trunc('week', start_time)::DATE - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN listens USING (user_id)
WHERE start_time >= cohort_week
GROUP BY cohort_week, week_offset, cohort_size
