SELECT user_id, movie_id, watch_count::FLOAT AS watch_count FROM pairs
