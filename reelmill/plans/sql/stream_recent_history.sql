SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY max(event_time) DESC, movie_id)::INT
           AS rank,
       movie_id, max(event_time) AS last_watched
FROM timed_new_watches
GROUP BY user_id, movie_id
QUALIFY rank <= 10
