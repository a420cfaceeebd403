WITH {star},
per_song AS (
    SELECT song_id, count(songplay_id) AS plays FROM first_titles LEFT JOIN songplays USING (song_id) GROUP BY song_id
),
placed AS (
    SELECT plays, (10 * (row_number() OVER (ORDER BY plays DESC, song_id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM per_song
)
SELECT decile, count(*) AS song_count, count(*) FILTER (plays = 0) AS unplayed_count, sum(plays)::BIGINT AS play_count,
    sum(sum(plays)) OVER (ORDER BY decile) / nullif(sum(sum(plays)) OVER (), 0) AS cumulative_share
FROM placed
GROUP BY decile
