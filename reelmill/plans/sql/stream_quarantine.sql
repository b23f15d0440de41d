SELECT topic, partition_no, offset_no,
       CASE WHEN body IS NULL THEN 'not_json_object'
            WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN movie_id IS NULL THEN 'bad_movie_id'
            WHEN event_time IS NULL THEN 'bad_time'
            ELSE 'ok'
       END AS status,
       user_id, movie_id, event_time
FROM messages
