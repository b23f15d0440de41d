SELECT (SELECT count(*) FROM stream_watches) AS n_watches,
       count(*) AS raw_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM stream_watches)) AS raw_users,
       (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM stream_watches)) AS raw_movies,
       (SELECT count(*) FROM pairs) AS clean_pairs,
       (SELECT count(DISTINCT user_id) FROM pairs) AS clean_users,
       (SELECT count(DISTINCT movie_id) FROM pairs) AS clean_movies,
       count(*) < 10 AS too_small
FROM (SELECT DISTINCT user_id, movie_id FROM stream_watches)
