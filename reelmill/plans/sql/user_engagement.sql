WITH favorites AS (
    SELECT user_id, genre AS favorite_genre
    FROM watches JOIN movie_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id,
       count(*) FILTER (table_name = 'stream_watches') AS watches,
       count(*) FILTER (table_name = 'stream_likes') AS likes,
       count(*) FILTER (table_name = 'stream_reviews') AS reviews,
       count(DISTINCT event_day) AS active_days,
       min(event_time) AS first_seen, max(event_time) AS last_seen, favorite_genre
FROM valid_events LEFT JOIN favorites USING (user_id)
GROUP BY ALL
