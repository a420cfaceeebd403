WITH {delivery},
first_load AS (WITH {star} SELECT * FROM table_counts),
all_events AS (SELECT * FROM listen_events UNION ALL BY NAME SELECT * EXCLUDE (file_path, line_no) FROM staged_events),
all_songs AS (SELECT * FROM song_catalog UNION ALL BY NAME SELECT * EXCLUDE (file_path) FROM staged_songs),
second_load AS (
    WITH listen_events AS (SELECT * FROM all_events), song_catalog AS (SELECT * FROM all_songs), {star}
    SELECT * FROM table_counts
)
SELECT table_name, first_load.row_count AS first_count,
    second_load.row_count + if(position > 2, first_load.row_count, 0) AS second_count
FROM first_load JOIN second_load USING (position, table_name)
