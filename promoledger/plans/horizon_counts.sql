-- Signup cohorts per day with first valid orders within 4, 7 and 10 days (multi-step form).
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL),
fo AS (SELECT user_id, MIN(created_at) AS first_order_at FROM vo GROUP BY user_id),
cohort AS (
    SELECT u.user_id, CAST(u.created_at + INTERVAL 9 HOUR AS DATE) AS cohort_day
    FROM users AS u
    WHERE u.level = 1 AND u.created_at IS NOT NULL 
),
g AS (
    SELECT c.user_id, c.cohort_day,
           date_diff('day', c.cohort_day, CAST(f.first_order_at + INTERVAL 9 HOUR AS DATE)) AS gap
    FROM cohort AS c LEFT JOIN fo AS f ON f.user_id = c.user_id
),
size AS (SELECT cohort_day, COUNT(DISTINCT user_id) AS cohort_size FROM g GROUP BY cohort_day),
w4 AS (SELECT cohort_day, COUNT(DISTINCT user_id) AS n FROM g WHERE gap <= 4 GROUP BY cohort_day),
w7 AS (SELECT cohort_day, COUNT(DISTINCT user_id) AS n FROM g WHERE gap <= 7 GROUP BY cohort_day),
w10 AS (SELECT cohort_day, COUNT(DISTINCT user_id) AS n FROM g WHERE gap <= 10 GROUP BY cohort_day)
SELECT s.cohort_day, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(w4.n, 0) AS BIGINT) AS within_4d,
       CAST(COALESCE(w7.n, 0) AS BIGINT) AS within_7d,
       CAST(COALESCE(w10.n, 0) AS BIGINT) AS within_10d
FROM size AS s
LEFT JOIN w4 ON w4.cohort_day = s.cohort_day
LEFT JOIN w7 ON w7.cohort_day = s.cohort_day
LEFT JOIN w10 ON w10.cohort_day = s.cohort_day
