SELECT user_id, movie_id,
       count(*) FILTER (table_name = 'stream_watches') AS watches,
       count(*) FILTER (table_name = 'stream_likes') AS likes,
       count(*) FILTER (table_name = 'stream_reviews') AS reviews,
       rating
FROM valid_events FULL JOIN current_ratings USING (user_id, movie_id)
GROUP BY ALL
