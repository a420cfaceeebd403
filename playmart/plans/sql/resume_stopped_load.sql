WITH {star}
SELECT table_name, row_count, if(position <= 4, 1, 2) AS written_in_run FROM table_counts
