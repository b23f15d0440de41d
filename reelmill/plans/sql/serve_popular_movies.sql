SELECT row_number() OVER (ORDER BY peak DESC, movie_id)::INT AS rank, movie_id,
       coalesce(c.title, 'Movie ' || movie_id) AS title, round_even(peak, 2) AS popularity_score
FROM (
    SELECT movie_id, coalesce(max(score), 0) AS peak
    FROM model_movies LEFT JOIN scores USING (movie_id)
    GROUP BY ALL
)
LEFT JOIN catalog_entries c USING (movie_id)
QUALIFY rank <= 10
