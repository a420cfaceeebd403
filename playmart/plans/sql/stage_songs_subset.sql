WITH {delivery}
SELECT * FROM staged_songs WHERE starts_with(file_path, 'songs/A/B/') OR starts_with(file_path, 'songs/B/B/')
