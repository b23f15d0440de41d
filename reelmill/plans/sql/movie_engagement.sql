WITH by_pair AS (
    SELECT movie_id, user_id,
           count(*) FILTER (table_name = 'stream_watches') AS w,
           count(*) FILTER (table_name = 'stream_likes') AS l,
           count(*) FILTER (table_name = 'stream_reviews') AS r
    FROM valid_events
    GROUP BY ALL
)
SELECT movie_id, coalesce(c.title, 'Movie ' || movie_id) AS title,
       coalesce(sum(w), 0)::BIGINT AS watches,
       coalesce(sum(l), 0)::BIGINT AS likes,
       coalesce(sum(r), 0)::BIGINT AS reviews,
       count(*) FILTER (w > 0) AS viewers,
       avg((l > 0)::INT) FILTER (w > 0) AS like_rate
FROM by_pair FULL JOIN catalog_entries c USING (movie_id)
GROUP BY ALL
