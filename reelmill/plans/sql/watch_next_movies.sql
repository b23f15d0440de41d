SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY transitions DESC, next_movie_id)::INT AS rank,
       next_movie_id, transitions,
       transitions / sum(transitions) OVER (PARTITION BY movie_id) AS share
FROM (
    SELECT movie_id, next_movie_id, count(*) AS transitions
    FROM (
        SELECT movie_id, lead(movie_id) OVER history AS next_movie_id,
               epoch_us(lead(event_time) OVER history) - epoch_us(event_time) AS pause
        FROM (SELECT DISTINCT user_id, movie_id, event_time FROM timed_watches)
        WINDOW history AS (PARTITION BY user_id ORDER BY event_time, movie_id)
    )
    WHERE movie_id <> next_movie_id AND pause > 0 AND pause <= 1800000000
    GROUP BY ALL
)
QUALIFY rank <= 10
