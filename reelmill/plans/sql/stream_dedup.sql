-- The job keeps the earliest arrival within the batch that first brings an event.
SELECT topic, user_id, movie_id, event_time, min(kafka_timestamp) AS kafka_timestamp
FROM valid_messages
WHERE event_time IS NOT NULL
GROUP BY ALL
