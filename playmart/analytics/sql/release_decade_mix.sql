WITH {star}
SELECT level, if(year > 0, year // 10 * 10, NULL) AS decade, count(*) AS play_count,
    count(DISTINCT song_id) AS song_count, count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM plays
GROUP BY level, decade
