WITH {star}
SELECT reaction.event_id, reaction.user_id, reaction.page,
    listen.event_id AS listen_event_id, listen.artist, listen.song
FROM timed_events AS reaction
LEFT JOIN (SELECT * FROM listens WHERE start_time IS NOT NULL) AS listen
    ON listen.user_id = reaction.user_id AND listen.session_id = reaction.session_id
    AND listen.event_id <> reaction.event_id AND reaction.ts BETWEEN listen.ts AND listen.ts + 600000
WHERE reaction.page IN ('Like', 'Dislike')
    AND reaction.user_id IS NOT NULL AND reaction.session_id IS NOT NULL AND reaction.start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reaction.event_id ORDER BY listen.ts DESC, listen.event_id DESC) = 1
