WITH
daily AS (SELECT event_day, movie_id, count(*) AS watches FROM timed_watches GROUP BY ALL),
compared AS (
    SELECT d.event_day, d.movie_id, d.watches, coalesce(sum(p.watches), 0)::BIGINT AS prior_watches
    FROM daily d
    LEFT JOIN daily p
        ON p.movie_id = d.movie_id AND p.event_day BETWEEN d.event_day - 7 AND d.event_day - 1
    GROUP BY ALL
)
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY rise DESC, movie_id)::INT AS rank,
       movie_id, watches, prior_watches, rise
FROM (SELECT *, (7 * watches - prior_watches) / 7 AS rise FROM compared)
WHERE rise > 0
QUALIFY rank <= 10
