SELECT user_id, row_number() OVER (ORDER BY user_id) AS position
FROM stored_events
WHERE table_name = 'stream_watches' AND user_id IS NOT NULL
GROUP BY user_id
