WITH {delivery},
fitted AS (
    SELECT source, file_path, line_no, name, text,
        if(strlen(text) <= byte_limit, text, text[:max_chars]) AS kept
    FROM (
        SELECT cells.*, byte_limit,
            len([n FOR n IN range(1, if(reason IS NULL, 0, byte_limit) + 1) IF strlen(text[:n]) <= byte_limit])
                AS max_chars
        FROM cells JOIN declared USING (source, name) JOIN verdicts USING (source, file_path, line_no)
        WHERE byte_limit IS NOT NULL AND (fault IS NULL OR fault[1] = 'too_long')
    )
),
staged AS (
    SELECT source, file_path, line_no, sum(strlen(text) - strlen(kept))::BIGINT AS bytes_cut,
        max(kept) FILTER (name IN ('artist', 'artist_name')) AS artist,
        max(kept) FILTER (name IN ('song', 'title')) AS song
    FROM fitted
    GROUP BY source, file_path, line_no
)
SELECT source, file_path, line_no, fault[1] AS reason, fault[1] = 'too_long' AS recovered,
    coalesce(bytes_cut, 0) AS bytes_cut,
    (
        SELECT count(*) FROM staged AS partner
        WHERE partner.source <> own.source AND partner.artist = own.artist AND partner.song = own.song
    ) AS play_count
FROM verdicts LEFT JOIN staged AS own USING (source, file_path, line_no)
WHERE fault IS NOT NULL
