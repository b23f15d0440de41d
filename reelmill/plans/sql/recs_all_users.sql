SELECT * FROM movies_by_user WHERE rank <= 10
