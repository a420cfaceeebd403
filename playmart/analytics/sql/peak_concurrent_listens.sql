WITH {star},
spans AS (
    SELECT start_time, start_time + to_seconds(ceil(length)) AS end_time
    FROM listens
    WHERE start_time IS NOT NULL AND length > 0 AND length <= 86400
)
SELECT peak_time::DATE AS listen_date, count(*) AS peak_listens, peak_time
FROM (SELECT DISTINCT start_time AS peak_time FROM spans) JOIN spans ON start_time <= peak_time AND peak_time < end_time
GROUP BY peak_time
QUALIFY row_number() OVER (PARTITION BY listen_date ORDER BY count(*) DESC, peak_time) = 1
