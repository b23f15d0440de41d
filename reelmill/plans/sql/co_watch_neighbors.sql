WITH
shared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_viewers
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
    HAVING count(*) >= 2
),
measured AS (
    SELECT s.*, common_viewers / (a.viewers + b.viewers - common_viewers) AS similarity
    FROM shared s
    JOIN audiences a ON a.movie_id = s.movie_id
    JOIN audiences b ON b.movie_id = s.other_movie_id
)
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT AS rank,
       other_movie_id, common_viewers, similarity
FROM measured
QUALIFY rank <= 10
