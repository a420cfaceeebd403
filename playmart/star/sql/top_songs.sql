WITH {star}
SELECT label AS song_title, value AS play_count FROM report_sections WHERE section = 'top_songs'
