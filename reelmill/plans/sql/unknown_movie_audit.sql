SELECT m.movie_id,
       CASE WHEN c.movie_id IS NULL THEN 'not_in_catalog' ELSE 'no_title' END AS problem,
       count(*) FILTER (table_name = 'stream_watches') AS watches,
       count(*) FILTER (table_name = 'stream_likes') AS likes,
       count(*) FILTER (table_name = 'stream_reviews') AS reviews,
       bool_or(table_name = 'model') AS in_model
FROM (
    SELECT movie_id, table_name FROM stored_events
    UNION ALL SELECT id, 'model' FROM item_factors
) m
LEFT JOIN catalog_entries c ON c.movie_id = m.movie_id
WHERE m.movie_id IS NOT NULL AND title IS NULL
GROUP BY ALL
