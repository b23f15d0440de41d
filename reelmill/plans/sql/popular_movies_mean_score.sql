SELECT row_number() OVER (ORDER BY mean_score DESC, movie_id)::INT AS rank, movie_id, mean_score
FROM (SELECT movie_id, avg(score) AS mean_score FROM users_by_movie WHERE rank <= 10 GROUP BY ALL)
QUALIFY rank <= 10
