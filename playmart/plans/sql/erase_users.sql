WITH erased AS (SELECT DISTINCT user_id FROM listen_events WHERE page = 'Cancel' AND user_id IS NOT NULL),
remaining AS (SELECT * FROM listen_events ANTI JOIN erased USING (user_id)),
earlier AS (
    WITH {star}
    SELECT table_name, row_count AS rows_before,
        CASE
            WHEN table_name IN ('staging_events_table', 'users') THEN (SELECT count(*) FROM erased)
            WHEN table_name = 'songplays' THEN (SELECT count(*) FROM erased SEMI JOIN songplays USING (user_id))
            ELSE 0
        END AS users_erased
    FROM table_counts
),
later AS (WITH listen_events AS (SELECT * FROM remaining), {star} SELECT * FROM table_counts)
SELECT table_name, rows_before, row_count AS rows_after, users_erased FROM earlier JOIN later USING (table_name)
