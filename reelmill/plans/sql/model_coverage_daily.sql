SELECT arrival_day, count(*) AS watches,
       count(*) FILTER (u.id IS NOT NULL AND m.id IS NOT NULL) AS scorable,
       scorable / count(*) AS coverage,
       count(DISTINCT user_id) FILTER (u.id IS NULL) AS cold_users,
       count(DISTINCT movie_id) FILTER (m.id IS NULL) AS cold_movies
FROM new_watches
LEFT JOIN user_factors u ON u.id = user_id
LEFT JOIN item_factors m ON m.id = movie_id
GROUP BY arrival_day
