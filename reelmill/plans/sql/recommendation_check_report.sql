WITH
active AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS activity_rank, user_id,
           count(*) AS total_watches
    FROM watches
    GROUP BY user_id
    QUALIFY activity_rank <= 5
),
texts AS (
    SELECT user_id,
           string_agg('Movie ' || movie_id || ' (' || round_even(score, 2)::DECIMAL(18, 2) || ')',
                      ', ' ORDER BY rank) AS recommendations
    FROM movies_by_user
    WHERE rank <= 5
    GROUP BY ALL
)
SELECT activity_rank, user_id, total_watches, recommendations,
       (SELECT count(DISTINCT user_id) FROM pairs) AS n_users,
       (SELECT count(DISTINCT movie_id) FROM pairs) AS n_movies,
       (SELECT count(*) FROM pairs) AS n_interactions
FROM active LEFT JOIN texts USING (user_id)
