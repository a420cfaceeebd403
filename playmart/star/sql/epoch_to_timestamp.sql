WITH {star}
SELECT event_id, ts, start_time FROM timed_events
