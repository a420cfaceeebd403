WITH {star}
SELECT start_time::DATE AS event_date, count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS listen_count,
    count(DISTINCT event_id) FILTER (song_id IS NOT NULL) AS matched_count, count(song_id) AS play_count,
    matched_count / nullif(listen_count, 0) AS match_rate
FROM timed_events LEFT JOIN song_catalog ON artist = artist_name AND song = title
GROUP BY event_date
