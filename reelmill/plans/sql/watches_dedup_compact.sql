SELECT user_id, movie_id, event_time, event_day, min(kafka_timestamp) AS kafka_timestamp,
       count(*) AS copies
FROM timed_watches
GROUP BY ALL
