declared(source, ordinal, name, type, byte_limit) AS (
    VALUES ('logs', 1, 'artist', 'text', 256), ('logs', 2, 'auth', 'text', 256), ('logs', 3, 'first_name', 'text', 128),
        ('logs', 4, 'gender', 'text', 8), ('logs', 5, 'item_in_session', 'int', NULL),
        ('logs', 6, 'last_name', 'text', 128), ('logs', 7, 'length', 'double', NULL), ('logs', 8, 'level', 'text', 16),
        ('logs', 9, 'location', 'text', 256), ('logs', 10, 'method', 'text', 16), ('logs', 11, 'page', 'text', 32),
        ('logs', 12, 'registration', 'bigint', NULL), ('logs', 13, 'session_id', 'bigint', NULL),
        ('logs', 14, 'song', 'text', 256), ('logs', 15, 'status', 'int', NULL), ('logs', 16, 'ts', 'bigint', NULL),
        ('logs', 17, 'user_agent', 'text', 256), ('logs', 18, 'user_id', 'bigint', NULL),
        ('songs', 1, 'song_id', 'text', 256), ('songs', 2, 'num_songs', 'int', NULL),
        ('songs', 3, 'artist_id', 'text', 256), ('songs', 4, 'artist_latitude', 'double', NULL),
        ('songs', 5, 'artist_longitude', 'double', NULL), ('songs', 6, 'artist_location', 'text', 1024),
        ('songs', 7, 'artist_name', 'text', 1024), ('songs', 8, 'title', 'text', 256),
        ('songs', 9, 'duration', 'double', NULL), ('songs', 10, 'year', 'int', NULL)
),
records AS MATERIALIZED (
    SELECT *,
        CASE
            -- DuckDB takes NaN, Infinity and trailing commas for valid, which JSON does not allow.
            WHEN regexp_matches(regexp_replace(record, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN NULL
            WHEN json_valid(record) THEN if(json_type(record) = 'OBJECT', record, NULL)
        END AS object
    FROM (
        SELECT 'logs' AS source, file_path, line_no, line AS record FROM log_lines
        WHERE NOT regexp_full_match(line, '\s*')
        UNION ALL SELECT 'songs', file_path, 1, body FROM song_files
    )
),
members AS (
    SELECT source, file_path, line_no, json_key, object ->> json_key AS text, json_type(object -> json_key) AS kind
    FROM (SELECT *, unnest(json_keys(object)) AS json_key FROM records)
),
column_keys AS (
    SELECT declared.*, if(source = 'logs', json_path[3:], name) AS wanted_key
    FROM declared LEFT JOIN log_paths USING (ordinal)
),
cells AS MATERIALIZED (
    SELECT members.*, ordinal, name, type,
        CASE
            WHEN type = 'text' THEN if(strlen(text) > byte_limit, 'too_long', NULL)
            WHEN text IS NULL OR text = '' THEN NULL
            WHEN NOT regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN 'bad_number'
            WHEN type = 'double' THEN if(isfinite(try_cast(text AS DOUBLE)), NULL, 'bad_number')
            WHEN try_cast(text AS DECIMAL(38, 18)) % 1 <> 0 THEN 'bad_number'
            WHEN if(type = 'int', try_cast(text AS INT), try_cast(text AS BIGINT)) IS NULL THEN 'bad_number'
        END AS reason
    FROM members JOIN column_keys
        ON members.source = column_keys.source AND wanted_key = if(members.source = 'logs', json_key, lower(json_key))
),
verdicts AS MATERIALIZED (
    SELECT source, file_path, line_no, record, texts,
        CASE
            WHEN object IS NULL THEN ['malformed', NULL]
            WHEN source = 'songs' AND texts['song_id'] IS NULL THEN ['missing_required', 'song_id']
            ELSE first_fault
        END AS fault
    FROM records LEFT JOIN (
        SELECT source, file_path, line_no, map_from_entries(list((name, text))) AS texts,
            arg_min([reason, name], (reason, ordinal)) FILTER (reason IS NOT NULL) AS first_fault
        FROM cells
        GROUP BY source, file_path, line_no
    ) USING (source, file_path, line_no)
),
staged_events AS (
    SELECT file_path, line_no, texts['artist'] AS artist, texts['auth'] AS auth, texts['first_name'] AS first_name,
        texts['gender'] AS gender, try_cast(texts['item_in_session'] AS INT) AS item_in_session,
        texts['last_name'] AS last_name, try_cast(texts['length'] AS DOUBLE) AS length, texts['level'] AS level,
        texts['location'] AS location, texts['method'] AS method, texts['page'] AS page,
        try_cast(texts['registration'] AS BIGINT) AS registration,
        try_cast(texts['session_id'] AS BIGINT) AS session_id, texts['song'] AS song,
        try_cast(texts['status'] AS INT) AS status, try_cast(texts['ts'] AS BIGINT) AS ts,
        texts['user_agent'] AS user_agent, try_cast(texts['user_id'] AS BIGINT) AS user_id
    FROM verdicts
    WHERE source = 'logs' AND fault IS NULL
),
staged_songs AS (
    SELECT file_path, texts['song_id'] AS song_id, try_cast(texts['num_songs'] AS INT) AS num_songs,
        texts['artist_id'] AS artist_id, try_cast(texts['artist_latitude'] AS DOUBLE) AS artist_latitude,
        try_cast(texts['artist_longitude'] AS DOUBLE) AS artist_longitude, texts['artist_location'] AS artist_location,
        texts['artist_name'] AS artist_name, texts['title'] AS title, try_cast(texts['duration'] AS DOUBLE) AS duration,
        try_cast(texts['year'] AS INT) AS year
    FROM verdicts
    WHERE source = 'songs' AND fault IS NULL
),
delivered_events AS (
    SELECT *,
        CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(ts // 1000 * 1000000) END
            AS start_time
    FROM staged_events
)
