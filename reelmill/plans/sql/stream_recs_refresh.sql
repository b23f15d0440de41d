SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, score
FROM scores
SEMI JOIN (SELECT user_id FROM new_watches) USING (user_id)
ANTI JOIN pairs USING (user_id, movie_id)
ANTI JOIN new_watches USING (user_id, movie_id)
QUALIFY rank <= 10
