WITH {delivery},
stored AS (
    SELECT user_id, first_name, last_name, gender, level, ts AS last_ts, 0 AS arrival
    FROM listen_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1
),
incoming AS (
    SELECT user_id, first_name, last_name, gender, level, ts AS last_ts, 1 AS arrival
    FROM staged_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, file_path DESC, line_no DESC) = 1
),
merged AS (
    SELECT * FROM (SELECT * FROM stored UNION ALL SELECT * FROM incoming)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC, arrival DESC) = 1
)
SELECT merged.* EXCLUDE (arrival),
    CASE
        WHEN stored.user_id IS NULL THEN 'insert'
        WHEN [merged.first_name, merged.last_name, merged.gender, merged.level]
            IS DISTINCT FROM [stored.first_name, stored.last_name, stored.gender, stored.level] THEN 'update'
        ELSE 'keep'
    END AS action
FROM merged LEFT JOIN stored ON merged.user_id = stored.user_id
