SELECT DISTINCT movieId AS movie_id FROM movie_fields WHERE movieId IS NOT NULL
