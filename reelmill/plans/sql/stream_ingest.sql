SELECT topic, user_text AS user_id, movie_text AS movie_id, text, time_text, kafka_timestamp,
       event_time
FROM messages
