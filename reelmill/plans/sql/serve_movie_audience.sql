SELECT request_id, rank, s.movie_id, coalesce(c.title, 'Movie ' || s.movie_id) AS title, s.user_id,
       round_even(score, 2) AS predicted_rating
FROM service_requests r
JOIN users_by_movie s ON s.movie_id = r.movie_id AND rank <= coalesce(top_n, 10)
LEFT JOIN catalog_entries c ON c.movie_id = s.movie_id
WHERE kind = 'users_for_movie'
