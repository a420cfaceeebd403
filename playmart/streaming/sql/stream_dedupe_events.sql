SELECT DISTINCT * EXCLUDE (event_id) FROM listen_events
