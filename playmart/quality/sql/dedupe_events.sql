SELECT min(event_id) AS event_id, * EXCLUDE (event_id), count(*) AS copies FROM listen_events GROUP BY ALL
