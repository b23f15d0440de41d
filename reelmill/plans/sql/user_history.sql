SELECT try_cast(w.user_id AS BIGINT) AS user_id,
       row_number() OVER (
           PARTITION BY w.user_id
           ORDER BY event_time NULLS FIRST, movie_id NULLS FIRST, watch_time NULLS FIRST
       ) AS position,
       movie_id, watch_time, event_time
FROM stream_watches w
WHERE w.user_id IN (SELECT user_id::VARCHAR FROM service_requests)
