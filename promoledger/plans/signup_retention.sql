-- Share of each week's signups with a valid order, week by week since signup.
WITH cohort AS (
    SELECT user_id, CAST(date_trunc('week', created_at + INTERVAL 9 HOUR) AS DATE) AS cohort_week
    FROM users WHERE level = 1 AND created_at IS NOT NULL
),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohort GROUP BY 1),
orders AS (
    SELECT user_id, CAST(date_trunc('week', created_at + INTERVAL 9 HOUR) AS DATE) AS order_week
    FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL
),
offsets AS (
    SELECT cohort_week, date_diff('day', cohort_week, order_week) // 7 AS week_offset, COUNT(DISTINCT user_id) AS active
    FROM cohort JOIN orders USING (user_id) WHERE order_week >= cohort_week GROUP BY 1, 2
),
shown AS (SELECT cohort_week, week_offset FROM offsets UNION SELECT cohort_week, 0 FROM sizes)
SELECT cohort_week, CAST(week_offset AS INTEGER) AS week_offset, cohort_size,
       COALESCE(active, 0) AS active_users,
       round_even(COALESCE(active, 0) / cohort_size * 1000, 0) / 1000 AS retention_rate
FROM shown JOIN sizes USING (cohort_week) LEFT JOIN offsets USING (cohort_week, week_offset)
