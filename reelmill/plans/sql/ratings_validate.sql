SELECT *,
       CASE WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN movie_id IS NULL THEN 'bad_movie_id'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rated_at IS NULL THEN 'bad_timestamp'
            WHEN line_no IN (SELECT line_no FROM current_ratings) THEN 'current'
            ELSE 'superseded'
       END AS status
FROM typed_ratings
