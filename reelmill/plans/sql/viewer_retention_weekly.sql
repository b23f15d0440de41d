WITH visits AS (
    SELECT user_id, monday, min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', arrival_day)::DATE AS monday FROM watches)
),
grid AS (
    SELECT cohort_week, cohort_users,
           unnest(range(((SELECT max(monday) FROM visits) - cohort_week) // 7 + 1))::INT AS week_no
    FROM (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
)
SELECT g.cohort_week, week_no, cohort_users, count(user_id) AS active_users,
       count(user_id) / cohort_users AS retention
FROM grid g
LEFT JOIN visits v ON v.cohort_week = g.cohort_week AND monday = g.cohort_week + 7 * week_no
GROUP BY g.cohort_week, week_no, cohort_users
