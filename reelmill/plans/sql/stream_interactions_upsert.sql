SELECT user_id, movie_id, count(*) AS watch_count, max(event_time) AS last_watched
FROM (
    SELECT user_id, movie_id, event_time FROM watches
    UNION ALL SELECT user_id, movie_id, event_time FROM new_watches
)
GROUP BY ALL
