SELECT movie_id, count(rank) AS n_lists,
       count(rank) / (SELECT nullif(count(*), 0) FROM model_users) AS user_share,
       min(rank) AS best_rank, coalesce(max(a.viewers), 0) AS viewers
FROM model_movies
LEFT JOIN (FROM movies_by_user WHERE rank <= 10) USING (movie_id)
LEFT JOIN audiences a USING (movie_id)
GROUP BY movie_id
