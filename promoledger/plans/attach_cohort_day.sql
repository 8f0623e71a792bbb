-- Valid orders of buyers with a second order, with that order's day.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL),
ranked AS (
    SELECT order_id, user_id, created_at,
           ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS order_rank,
           LAG(created_at) OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS previous_at
    FROM vo
),
nth AS (SELECT user_id, CAST(created_at + INTERVAL 9 HOUR AS DATE) AS cohort_day FROM ranked WHERE order_rank = 2)
SELECT r.order_id, r.user_id, CAST(r.order_rank AS INTEGER) AS order_rank, CAST(r.created_at + INTERVAL 9 HOUR AS DATE) AS order_day, n.cohort_day
FROM ranked AS r JOIN nth AS n ON n.user_id = r.user_id
