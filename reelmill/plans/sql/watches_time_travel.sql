WITH archived AS (FROM messages WHERE topic = 'movie-stream')
SELECT (row_number() OVER (ORDER BY commit_day) - 1)::INT AS version, commit_day,
       count(*) AS n_rows,
       count(DISTINCT (user_id, movie_id)) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)
           AS n_interactions,
       max(event_time) AS latest_event_time
FROM (SELECT DISTINCT arrival_day AS commit_day FROM archived)
JOIN archived ON arrival_day <= commit_day
GROUP BY commit_day
