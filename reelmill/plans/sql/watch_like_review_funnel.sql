WITH
watched AS (SELECT user_id, movie_id, min(event_time) AS since FROM timed_watches GROUP BY ALL),
liked AS (
    SELECT user_id, movie_id, min(event_time) AS liked_at
    FROM valid_events JOIN watched USING (user_id, movie_id)
    WHERE table_name = 'stream_likes' AND event_time >= since
    GROUP BY ALL
),
reviewed AS (
    SELECT user_id, movie_id, min(event_time) AS reviewed_at
    FROM valid_events JOIN liked l USING (user_id, movie_id)
    WHERE table_name = 'stream_reviews' AND event_time >= l.liked_at
    GROUP BY ALL
)
SELECT movie_id, count(*) AS viewers, count(liked_at) AS likers, count(reviewed_at) AS reviewers
FROM watched LEFT JOIN liked USING (user_id, movie_id) LEFT JOIN reviewed USING (user_id, movie_id)
GROUP BY ALL
