SELECT line_no, movieId AS movie_id, title, genres FROM movie_fields ORDER BY line_no LIMIT 10
