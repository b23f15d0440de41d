WITH id_texts AS (
    SELECT 'topic_messages' AS table_name,
           (CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END)
               ->> 'user_id' AS id_text
    FROM topic_messages
    UNION ALL SELECT 'rating_lines', split_part(line_text, '::', 1) FROM rating_lines
),
owners AS (
    SELECT table_name, user_id FROM stored_events
    UNION ALL SELECT 'user_factors', id FROM user_factors
    UNION ALL
    SELECT table_name,
           try_cast(
               regexp_extract(id_text, '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$', 1) AS INT)
    FROM id_texts
),
listed AS (SELECT DISTINCT user_id, 0 AS none FROM service_requests WHERE kind = 'similar_users')
SELECT table_name, user_id, count(*) AS rows_before, coalesce(min(none), count(*)) AS rows_after
FROM owners LEFT JOIN listed USING (user_id)
GROUP BY table_name, user_id
