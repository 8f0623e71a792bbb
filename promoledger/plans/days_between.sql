-- Days from signup to first valid order.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL),
fo AS (SELECT user_id, MIN(created_at) AS first_order_at FROM vo GROUP BY user_id)
SELECT u.user_id, CAST(date_diff('day', CAST(u.created_at + INTERVAL 9 HOUR AS DATE), CAST(f.first_order_at + INTERVAL 9 HOUR AS DATE)) AS INTEGER) AS gap_days
FROM users AS u JOIN fo AS f ON f.user_id = u.user_id
