WITH
relevant AS (
    SELECT DISTINCT user_id, movie_id FROM new_watches ANTI JOIN pairs USING (user_id, movie_id)
),
evaluated AS (
    SELECT user_id, count(*) AS n_relevant
    FROM relevant SEMI JOIN model_users USING (user_id)
    GROUP BY ALL
),
listed AS (
    SELECT 'model' AS method, user_id, rank, movie_id FROM unseen_by_user
    UNION ALL
    SELECT 'popular', user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY coalesce(viewers, 0) DESC, movie_id),
           movie_id
    FROM unseen_by_user LEFT JOIN audiences USING (movie_id)
),
hits AS (FROM listed SEMI JOIN relevant USING (user_id, movie_id) WHERE rank <= 10),
methods AS (SELECT unnest(['model', 'popular']) AS method),
by_user AS (
    SELECT method, user_id, n_relevant, count(rank) AS n_hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (FROM methods, evaluated) LEFT JOIN hits USING (method, user_id)
    GROUP BY ALL
)
SELECT method, count(user_id) AS n_users,
       avg(n_hits / 10) AS precision_at_10,
       avg(n_hits / n_relevant) AS recall_at_10,
       avg(gain / list_sum([1 / log2(i + 1) FOR i IN generate_series(1, least(10, n_relevant))]))
           AS ndcg_at_10
FROM methods LEFT JOIN by_user USING (method)
GROUP BY method
