SELECT r.user_id, n_requests,
       EXISTS (
           FROM stored_events e WHERE table_name = 'stream_watches' AND e.user_id = r.user_id
       ) AS has_history,
       EXISTS (FROM user_factors WHERE id = r.user_id) AS in_model
FROM (SELECT user_id, count(*) AS n_requests FROM service_requests GROUP BY ALL) r
WHERE r.user_id IS NOT NULL
