-- Every account with what it ordered, which coupons it got and used, and its campaign points.
WITH orders AS (
    SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL
),
issued AS (SELECT DISTINCT * FROM issued_coupons),
uses AS (SELECT DISTINCT * FROM point_uses)
SELECT u.user_id, u.level, CAST(u.created_at + INTERVAL 9 HOUR AS DATE) AS signup_day,
       (SELECT COUNT(*) FROM orders AS o WHERE o.user_id = u.user_id) AS valid_orders,
       (SELECT MIN(created_at) FROM orders AS o WHERE o.user_id = u.user_id) AS first_order_at,
       (SELECT MAX(created_at) FROM orders AS o WHERE o.user_id = u.user_id) AS last_order_at,
       CAST(COALESCE((SELECT SUM(paid_amount) FROM orders AS o WHERE o.user_id = u.user_id), 0) AS BIGINT) AS paid_amount,
       (SELECT COUNT(*) FROM issued AS i WHERE i.user_id = u.user_id) AS coupons_issued,
       (SELECT COUNT(*) FROM issued AS i WHERE i.user_id = u.user_id AND i.status = 'USED') AS coupons_used,
       CAST(COALESCE((SELECT SUM(benefit) FROM issued AS i WHERE i.user_id = u.user_id AND i.status = 'USED'), 0) AS BIGINT) AS coupon_amount,
       CAST(COALESCE((SELECT SUM(p.used_points) FROM uses AS p JOIN point_grants AS g ON g.grant_id = p.grant_id
                      WHERE g.user_id = u.user_id AND g.status = 11), 0) AS BIGINT) AS campaign_points
FROM users AS u
