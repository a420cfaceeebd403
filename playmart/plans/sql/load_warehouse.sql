WITH {delivery},
listen_events AS (SELECT row_number() OVER () AS event_id, * EXCLUDE (file_path, line_no) FROM staged_events),
song_catalog AS (SELECT * EXCLUDE (file_path) FROM staged_songs),
{star}
SELECT * FROM report_sections
