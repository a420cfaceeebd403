WITH {star}
PIVOT (SELECT hour(start_time)::INT AS hour, lower(dayname(start_time)) AS day FROM plays WHERE start_time IS NOT NULL)
ON day IN ('sunday', 'monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday')
USING count(*)
