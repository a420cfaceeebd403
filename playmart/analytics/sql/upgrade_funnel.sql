WITH free_listen AS (
    SELECT user_id, min(ts) AS reached FROM listen_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND page = 'NextSong' AND level = 'free' GROUP BY user_id
),
plans AS (
    SELECT user_id, min(ts) AS reached FROM listen_events JOIN free_listen USING (user_id)
    WHERE ts > free_listen.reached AND page = 'Plans' GROUP BY user_id
),
upgrade AS (
    SELECT user_id, min(ts) AS reached FROM listen_events JOIN plans USING (user_id)
    WHERE ts > plans.reached AND page = 'Upgrade' GROUP BY user_id
),
paid_listen AS (
    SELECT DISTINCT user_id FROM listen_events JOIN upgrade USING (user_id)
    WHERE ts > upgrade.reached AND page = 'NextSong' AND level = 'paid'
),
steps(step, step_name, user_count) AS (
    SELECT 1, 'free_listen', count(*) FROM free_listen
    UNION ALL SELECT 2, 'plans', count(*) FROM plans
    UNION ALL SELECT 3, 'upgrade', count(*) FROM upgrade
    UNION ALL SELECT 4, 'paid_listen', count(*) FROM paid_listen
)
SELECT *, user_count / nullif(lag(user_count) OVER (ORDER BY step), 0) AS conversion FROM steps
