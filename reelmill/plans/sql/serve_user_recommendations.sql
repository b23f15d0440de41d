SELECT request_id, rank, s.user_id, s.movie_id, coalesce(c.title, 'Unknown Title') AS title,
       round_even(score, 2) AS predicted_rating
FROM service_requests r
JOIN movies_by_user s ON s.user_id = r.user_id AND rank <= coalesce(top_n, 10)
LEFT JOIN catalog_entries c ON c.movie_id = s.movie_id
WHERE kind = 'movies_for_user'
