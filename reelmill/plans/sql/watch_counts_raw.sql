SELECT user_id, movie_id, count(*) AS watch_count FROM stream_watches GROUP BY ALL
