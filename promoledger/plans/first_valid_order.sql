-- Earliest valid order per buyer.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL),
fo AS (SELECT user_id, MIN(created_at) AS first_order_at FROM vo GROUP BY user_id)
SELECT * FROM fo
