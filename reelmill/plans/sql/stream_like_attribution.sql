SELECT l.partition_no, l.offset_no, l.user_id, l.movie_id, l.event_time AS liked_at,
       max(w.event_time) AS watched_at,
       min(epoch(l.event_time) - epoch(w.event_time))::BIGINT AS delay_seconds
FROM valid_messages l
LEFT JOIN timed_new_watches w
    ON w.user_id = l.user_id AND w.movie_id = l.movie_id
    AND epoch(w.event_time) BETWEEN epoch(l.event_time) - 3600 AND epoch(l.event_time)
WHERE l.topic = 'movie-likes' AND l.event_time IS NOT NULL
GROUP BY ALL
