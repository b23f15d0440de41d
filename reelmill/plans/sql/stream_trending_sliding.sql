SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT AS rank,
       movie_id, count(*) AS watches
FROM (
    SELECT to_timestamp((floor(epoch(event_time) / 3600) - hours_back) * 3600) AS window_start,
           movie_id
    FROM timed_new_watches, range(6) AS r(hours_back)
)
GROUP BY window_start, movie_id
QUALIFY rank <= 10
