SELECT row_number() OVER (ORDER BY prediction DESC, user_id, movie_id)::INT AS rank, *
FROM predictions
QUALIFY rank <= 10
