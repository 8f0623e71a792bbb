-- Final daily valid orders and buyers after the whole stream of orders.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT CAST(created_at + INTERVAL 9 HOUR AS DATE) AS order_day, CAST(COUNT(*) AS BIGINT) AS valid_orders, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers
FROM vo GROUP BY 1
