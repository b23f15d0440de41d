SELECT partition_no, offset_no, user_id, movie_id, event_time,
       coalesce(c.title, 'Movie ' || movie_id) AS title, list_dot_product(u.v, m.v) AS prediction
FROM new_watches
LEFT JOIN catalog_entries c USING (movie_id)
LEFT JOIN model_users u USING (user_id)
LEFT JOIN model_movies m USING (movie_id)
