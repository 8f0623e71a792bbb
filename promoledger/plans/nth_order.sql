-- Buyers whose second valid order is in the window.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL),
ranked AS (
    SELECT order_id, user_id, created_at,
           ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS order_rank,
           LAG(created_at) OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS previous_at
    FROM vo
)
SELECT user_id, order_id, CAST(created_at + INTERVAL 9 HOUR AS DATE) AS cohort_day FROM ranked WHERE order_rank = 2 AND created_at >= TIMESTAMP '2024-03-03 15:00:00' AND created_at < TIMESTAMP '2024-03-17 15:00:00'
