SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)::INT AS rank,
       similar_movie_id, similarity
FROM (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
           list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
    FROM model_movies a JOIN model_movies b ON a.movie_id <> b.movie_id
    WHERE a.norm > 0 AND b.norm > 0
)
QUALIFY rank <= 10
