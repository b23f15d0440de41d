-- The tables with their ids, times, payloads and fields read. Unused parts cost nothing.
WITH
stored_events AS (
    SELECT e.* EXCLUDE (user_id, movie_id),
           try_cast(regexp_extract(e.user_id, $id_pattern, 1) AS INT)::BIGINT AS user_id,
           try_cast(regexp_extract(e.movie_id, $id_pattern, 1) AS INT)::BIGINT AS movie_id,
           make_timestamp(epoch_us(event_time))::DATE AS event_day,
           make_timestamp(epoch_us(kafka_timestamp))::DATE AS arrival_day,
           (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS lag_seconds
    FROM (
        SELECT 'stream_watches' AS table_name, * FROM stream_watches
        UNION ALL BY NAME SELECT 'stream_likes' AS table_name, * FROM stream_likes
        UNION ALL BY NAME SELECT 'stream_reviews' AS table_name, * FROM stream_reviews
    ) e
),
valid_events AS (FROM stored_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
watches AS (FROM valid_events WHERE table_name = 'stream_watches'),
timed_watches AS (FROM watches WHERE event_time IS NOT NULL),
pairs AS (SELECT user_id, movie_id, count(*) AS watch_count FROM watches GROUP BY ALL),
audiences AS (SELECT movie_id, count(*) AS viewers FROM pairs GROUP BY ALL),

message_bodies AS (
    SELECT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload
           END AS body
    FROM topic_messages
    WHERE topic IN ('movie-stream', 'movie-likes', 'movie-reviews')
),
message_fields AS (
    SELECT *,
           body ->> 'user_id' AS user_text,
           body ->> 'movie_id' AS movie_text,
           CASE topic WHEN 'movie-reviews' THEN body ->> 'text' END AS text,
           CASE topic
               WHEN 'movie-stream' THEN body ->> 'watch_time'
               WHEN 'movie-likes' THEN body ->> 'liked_at'
               ELSE body ->> 'reviewed_at'
           END AS time_text
    FROM message_bodies
),
messages AS (
    SELECT m.*,
           try_cast(regexp_extract(user_text, $id_pattern, 1) AS INT)::BIGINT AS user_id,
           try_cast(regexp_extract(movie_text, $id_pattern, 1) AS INT)::BIGINT AS movie_id,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d(T.{8}Z| .{8})')
                     AND regexp_full_match(time_text[12:19], '([01]\d|2[0-3])(:[0-5]\d){2}')
                THEN try_cast(left(time_text, 19) || '+00' AS TIMESTAMPTZ)
           END AS event_time,
           make_timestamp(epoch_us(kafka_timestamp))::DATE AS arrival_day
    FROM message_fields m
),
valid_messages AS (FROM messages WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
new_watches AS (FROM valid_messages WHERE topic = 'movie-stream'),
timed_new_watches AS (FROM new_watches WHERE event_time IS NOT NULL),

movie_fields AS (
    SELECT line_no, nullif(f[1], '') AS movieId, nullif(f[2], '') AS title,
           nullif(f[3], '') AS genres,
           try_cast(regexp_extract(f[1], $id_pattern, 1) AS INT)::BIGINT AS parsed_id
    FROM (SELECT *, string_split(line_text, '::') AS f FROM movie_lines)
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
),
catalog_entries AS (
    SELECT parsed_id AS movie_id, title, genres
    FROM movie_fields
    WHERE parsed_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parsed_id ORDER BY line_no DESC) = 1
),
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM catalog_entries)
    WHERE genre <> ''
),

rating_fields AS (
    SELECT line_no, nullif(f[1], '') AS userId, nullif(f[2], '') AS movieId,
           nullif(f[3], '') AS rating, nullif(f[4], '') AS "timestamp"
    FROM (SELECT *, string_split(line_text, '::') AS f FROM rating_lines)
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
),
typed_ratings AS (
    SELECT line_no,
           try_cast(regexp_extract(userId, $id_pattern, 1) AS INT)::BIGINT AS user_id,
           try_cast(regexp_extract(movieId, $id_pattern, 1) AS INT)::BIGINT AS movie_id,
           CASE WHEN regexp_full_match(r.rating, '[0-9]+(\.[0-9]+)?')
                     AND try_cast(r.rating AS DOUBLE) BETWEEN 0.5 AND 5
                THEN try_cast(r.rating AS DOUBLE)
           END AS rating,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{1,10}')
                THEN to_timestamp(try_cast("timestamp" AS BIGINT))
           END AS rated_at
    FROM rating_fields r
),
current_ratings AS (
    FROM typed_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND rating IS NOT NULL AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, line_no DESC) = 1
),

register_lines AS (
    SELECT export_name, line_no,
           [nullif(nullif(piece, ''), '\N') FOR piece IN string_split(line_text, chr(9))] AS f
    FROM (
        SELECT 'basics' AS export_name, * FROM title_basics_lines
        UNION ALL SELECT 'ratings', * FROM title_rating_lines
    )
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
      AND split_part(line_text, chr(9), 1) <> 'tconst'
),
basics_fields AS (
    SELECT line_no, f[1] AS tconst, f[2] AS titleType, f[3] AS primaryTitle, f[6] AS startYear,
           f[9] AS genres
    FROM register_lines WHERE export_name = 'basics'
),
title_rating_fields AS (
    SELECT line_no, f[1] AS tconst, f[2] AS averageRating, f[3] AS numVotes
    FROM register_lines WHERE export_name = 'ratings'
),
last_title_ratings AS (
    FROM title_rating_fields
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC) = 1
),

model_users AS (
    SELECT id AS user_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM user_factors
),
model_movies AS (
    SELECT id AS movie_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM item_factors
),
scores AS (
    SELECT user_id, movie_id, list_dot_product(u.v, m.v) AS score FROM model_users u, model_movies m
),
movies_by_user AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
           movie_id, score
    FROM scores
),
users_by_movie AS (
    SELECT movie_id,
           row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS rank,
           user_id, score
    FROM scores
),
unseen_by_user AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
           movie_id, score
    FROM scores ANTI JOIN pairs USING (user_id, movie_id)
),
predictions AS (
    SELECT user_id, movie_id, watch_count, list_dot_product(u.v, m.v) AS prediction
    FROM pairs JOIN model_users u USING (user_id) JOIN model_movies m USING (movie_id)
)
