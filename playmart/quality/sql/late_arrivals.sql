WITH {delivery},
dated AS (
    SELECT try_cast(regexp_extract(string_split(file_path, '/')[-1], '^\d\d\d\d-\d\d-\d\d') AS DATE) AS delivery_date,
        start_time::DATE AS event_date
    FROM delivered_events
)
SELECT delivery_date, (delivery_date - event_date)::INT AS days_late, count(*) AS event_count FROM dated GROUP BY ALL
