-- First-order cohorts and second orders, cohorts without a 4-day conversion dropped.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL),
ranked AS (
    SELECT order_id, user_id, created_at,
           ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS order_rank,
           LAG(created_at) OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS previous_at
    FROM vo
),
cohort AS (
    SELECT user_id, CAST(created_at + INTERVAL 9 HOUR AS DATE) AS cohort_day FROM ranked
    WHERE order_rank = 1 AND created_at >= TIMESTAMP '2024-03-03 15:00:00' AND created_at < TIMESTAMP '2024-03-17 15:00:00'
),
s AS (SELECT cohort_day, COUNT(DISTINCT user_id) AS cohort_size FROM cohort GROUP BY cohort_day)
SELECT s.cohort_day, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(w4.n, 0) AS BIGINT) AS within_4d,
       CAST(COALESCE(w7.n, 0) AS BIGINT) AS within_7d,
       CAST(COALESCE(w10.n, 0) AS BIGINT) AS within_10d,
       CAST(COALESCE(w14.n, 0) AS BIGINT) AS within_14d
FROM s
LEFT JOIN (SELECT c.cohort_day, COUNT(DISTINCT c.user_id) AS n FROM cohort AS c JOIN ranked AS r ON r.user_id = c.user_id AND r.order_rank = 1 + 1 WHERE date_diff('day', c.cohort_day, CAST(r.created_at + INTERVAL 9 HOUR AS DATE)) <= 4 GROUP BY c.cohort_day) AS w4 ON w4.cohort_day = s.cohort_day
LEFT JOIN (SELECT c.cohort_day, COUNT(DISTINCT c.user_id) AS n FROM cohort AS c JOIN ranked AS r ON r.user_id = c.user_id AND r.order_rank = 1 + 1 WHERE date_diff('day', c.cohort_day, CAST(r.created_at + INTERVAL 9 HOUR AS DATE)) <= 7 GROUP BY c.cohort_day) AS w7 ON w7.cohort_day = s.cohort_day
LEFT JOIN (SELECT c.cohort_day, COUNT(DISTINCT c.user_id) AS n FROM cohort AS c JOIN ranked AS r ON r.user_id = c.user_id AND r.order_rank = 1 + 1 WHERE date_diff('day', c.cohort_day, CAST(r.created_at + INTERVAL 9 HOUR AS DATE)) <= 10 GROUP BY c.cohort_day) AS w10 ON w10.cohort_day = s.cohort_day
LEFT JOIN (SELECT c.cohort_day, COUNT(DISTINCT c.user_id) AS n FROM cohort AS c JOIN ranked AS r ON r.user_id = c.user_id AND r.order_rank = 1 + 1 WHERE date_diff('day', c.cohort_day, CAST(r.created_at + INTERVAL 9 HOUR AS DATE)) <= 14 GROUP BY c.cohort_day) AS w14 ON w14.cohort_day = s.cohort_day
WHERE COALESCE(w4.n, 0) > 0
