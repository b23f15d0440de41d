SELECT user_id, rank, movie_id, 'model' AS source, score
FROM unseen_by_user SEMI JOIN pairs USING (user_id)
WHERE rank <= 10
UNION ALL
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY viewers DESC, movie_id)::INT AS rank,
       movie_id, 'popular', NULL
FROM (FROM (SELECT DISTINCT user_id FROM pairs ANTI JOIN model_users USING (user_id)), audiences)
ANTI JOIN pairs USING (user_id, movie_id)
QUALIFY rank <= 10
