SELECT * FROM users_by_movie WHERE rank <= 10
