WITH
paused AS (
    SELECT *,
           epoch(event_time)
               - lag(epoch(event_time)) OVER (PARTITION BY user_id ORDER BY event_time)
               AS pause_seconds
    FROM timed_new_watches
),
numbered AS (
    SELECT *,
           count(*) FILTER (pause_seconds > 1800) OVER (PARTITION BY user_id ORDER BY event_time)
               AS session_no
    FROM paused
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS watches, count(DISTINCT movie_id) AS movies
FROM numbered
GROUP BY user_id, session_no
