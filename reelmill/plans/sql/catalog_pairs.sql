SELECT line_no, movieId AS movie_id, title
FROM movie_fields
WHERE movieId IS NOT NULL AND title IS NOT NULL
