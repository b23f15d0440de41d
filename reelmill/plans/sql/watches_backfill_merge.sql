SELECT user_id, movie_id, event_time, kafka_timestamp, 'stored' AS origin FROM timed_watches
UNION ALL
SELECT user_id, movie_id, event_time, min(kafka_timestamp), 'backlog'
FROM timed_new_watches ANTI JOIN timed_watches USING (user_id, movie_id, event_time)
GROUP BY user_id, movie_id, event_time
