-- Signup-cohort users with a first valid order within seven days.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL),
fo AS (SELECT user_id, MIN(created_at) AS first_order_at FROM vo GROUP BY user_id),
g AS (
    SELECT u.user_id, CAST(u.created_at + INTERVAL 9 HOUR AS DATE) AS cohort_day, CAST(f.first_order_at + INTERVAL 9 HOUR AS DATE) AS first_order_day
    FROM users AS u JOIN fo AS f ON f.user_id = u.user_id
    WHERE u.level = 1 AND u.created_at >= TIMESTAMP '2024-02-25 15:00:00' AND u.created_at < TIMESTAMP '2024-03-10 15:00:00'
)
SELECT user_id, cohort_day, first_order_day, CAST(date_diff('day', cohort_day, first_order_day) AS INTEGER) AS gap_days
FROM g WHERE date_diff('day', cohort_day, first_order_day) <= 7
