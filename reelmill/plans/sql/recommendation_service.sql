WITH entries AS (
    SELECT kind, request_id, coalesce(top_n, 10) AS top_n, s.movie_id AS answer_id, score AS value
    FROM service_requests r JOIN scores s ON s.user_id = r.user_id
    WHERE kind = 'movies_for_user'
    UNION ALL
    SELECT kind, request_id, coalesce(top_n, 10), s.user_id, score
    FROM service_requests r JOIN scores s ON s.movie_id = r.movie_id
    WHERE kind = 'users_for_movie'
    UNION ALL
    SELECT kind, request_id, coalesce(top_n, 5), b.user_id,
           list_dot_product(a.v, b.v) / (a.norm * b.norm)
    FROM service_requests r
    JOIN model_users a ON a.user_id = r.user_id
    JOIN model_users b ON b.user_id <> a.user_id
    WHERE kind = 'similar_users' AND a.norm > 0 AND b.norm > 0
    UNION ALL
    SELECT 'popular_best', NULL, 10, movie_id, coalesce(max(score), 0)
    FROM model_movies LEFT JOIN scores USING (movie_id)
    GROUP BY movie_id
    UNION ALL
    SELECT 'popular_mean', NULL, 10, movie_id, avg(score)
    FROM users_by_movie WHERE rank <= 10
    GROUP BY movie_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, request_id ORDER BY value DESC, answer_id) AS place
    FROM entries
    QUALIFY place <= top_n
),
lists AS (
    SELECT kind, request_id FROM service_requests
    UNION ALL VALUES ('popular_best', NULL), ('popular_mean', NULL)
)
SELECT l.kind, l.request_id, coalesce(place, 0)::INT AS rank, answer_id, value
FROM lists l
LEFT JOIN ranked r ON r.kind = l.kind AND r.request_id IS NOT DISTINCT FROM l.request_id
