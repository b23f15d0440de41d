WITH weekly AS (
    SELECT *, count(*) OVER (PARTITION BY week_start) AS week_total
    FROM (SELECT *, date_trunc('week', event_day)::DATE AS week_start FROM timed_watches)
)
SELECT week_start, coalesce(g.genre, '(none)') AS genre, count(*) AS watches,
       count(DISTINCT user_id) AS viewers, count(*) / max(week_total) AS share
FROM weekly LEFT JOIN movie_genres g USING (movie_id)
GROUP BY ALL
