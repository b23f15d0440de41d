SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, movie_id)::INT AS rank,
       movie_id, coalesce(c.title, 'Movie ' || movie_id) AS title,
       count(*) AS watches, count(DISTINCT user_id) AS viewers
FROM timed_watches LEFT JOIN catalog_entries c USING (movie_id)
GROUP BY event_day, movie_id, c.title
QUALIFY rank <= 10
