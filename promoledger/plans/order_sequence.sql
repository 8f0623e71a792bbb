-- Every valid order numbered within its buyer.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL),
ranked AS (
    SELECT order_id, user_id, created_at,
           ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS order_rank,
           LAG(created_at) OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS previous_at
    FROM vo
)
SELECT order_id, user_id, created_at, CAST(order_rank AS INTEGER) AS order_rank FROM ranked
