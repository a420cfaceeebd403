WITH {delivery}
SELECT * FROM staged_events
