WITH {delivery},
arrivals AS (
    SELECT *, false AS delivered FROM listen_events UNION ALL BY NAME SELECT *, true AS delivered FROM delivered_events
),
first_copies AS (
    SELECT * FROM arrivals
    QUALIFY row_number() OVER (
        PARTITION BY artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method,
            page, registration, session_id, song, status, ts, user_agent, user_id
        ORDER BY delivered, file_path, line_no
    ) = 1
)
SELECT file_path, line_no, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM first_copies JOIN song_catalog ON artist = artist_name AND song = title
WHERE delivered
