WITH {delivery}
SELECT source, json_key,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(kind), 'null')
    END AS json_type,
    count(*) AS record_count, min(file_path) AS first_file,
    EXISTS (
        SELECT * FROM column_keys
        WHERE column_keys.source = members.source
            AND wanted_key = if(members.source = 'logs', json_key, lower(json_key))
    ) AS is_loaded
FROM members
GROUP BY source, json_key, json_type
