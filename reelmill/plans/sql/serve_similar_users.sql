SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY similarity DESC, similar_user_id)::INT AS rank,
       user_id, similar_user_id, similarity
FROM (
    SELECT request_id, top_n, a.user_id, b.user_id AS similar_user_id,
           list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
    FROM service_requests r
    JOIN model_users a ON a.user_id = r.user_id
    JOIN model_users b ON b.user_id <> a.user_id
    WHERE kind = 'similar_users' AND a.norm > 0 AND b.norm > 0
)
QUALIFY rank <= coalesce(top_n, 5)
