-- Watches are counted by day of arrival. One is left out if earlier days had closed its hour.
WITH kept AS (
    SELECT movie_id, epoch(event_time) AS event_second,
           floor(epoch(event_time) / 3600) * 3600 AS hour_second,
           floor(epoch(kafka_timestamp) / 86400) AS arrival_day
    FROM timed_new_watches
    WHERE epoch_us(event_time) - epoch_us(kafka_timestamp) <= 3600e6
), days AS (
    SELECT arrival_day, max(max(event_second)) OVER earlier - 86400 AS closed_until
    FROM kept
    GROUP BY arrival_day
    WINDOW earlier AS (ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT to_timestamp(hour_second) AS hour_start, movie_id, count(*) AS watches
FROM kept JOIN days USING (arrival_day)
WHERE hour_second + 3600 <= (SELECT max(event_second) FROM kept) - 86400
  AND (closed_until IS NULL OR hour_second + 3600 > closed_until)
GROUP BY ALL
