SELECT table_name, arrival_day, count(*) AS n_rows,
       count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS bad_ids,
       count(*) FILTER (event_time IS NULL) AS bad_times,
       count(*) FILTER (lag_seconds > 3600) AS late_rows,
       count(*) FILTER (lag_seconds < 0) AS early_rows,
       max(lag_seconds) AS max_lag_seconds
FROM stored_events
GROUP BY ALL
