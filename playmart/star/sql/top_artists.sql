WITH {star}
SELECT label AS artist_name, value AS play_count FROM report_sections WHERE section = 'top_artists'
