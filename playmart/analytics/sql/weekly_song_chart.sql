WITH {star},
ranked AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS play_count,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id)::INT AS rank
    FROM songplays
    WHERE start_time IS NOT NULL
    GROUP BY week_start, song_id
)
SELECT chart.week_start, chart.rank, chart.song_id, title, chart.play_count, earlier.rank AS previous_rank
FROM ranked AS chart
JOIN first_titles USING (song_id)
LEFT JOIN ranked AS earlier ON earlier.song_id = chart.song_id AND earlier.week_start = chart.week_start - 7
WHERE chart.rank <= 20
