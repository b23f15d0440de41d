SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY watch_count DESC, movie_id)::INT AS rank
FROM pairs SEMI JOIN service_requests USING (user_id)
