WITH {star},
first_copies AS (SELECT min(event_id) AS event_id, * EXCLUDE (event_id) FROM listen_events GROUP BY ALL),
months AS (
    SELECT year(start_time)::INT AS year, month(start_time)::INT AS month,
        songplay_id IN (SELECT event_id FROM first_copies) AS is_first_copy
    FROM songplays
)
SELECT year, month, count(*) AS rows_before, count(*) FILTER (is_first_copy OR NOT reloaded) AS rows_after, reloaded
FROM (SELECT *, coalesce(year = 2025 AND month = 1, false) AS reloaded FROM months)
GROUP BY year, month, reloaded
