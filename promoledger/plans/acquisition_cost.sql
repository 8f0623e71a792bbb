-- Coupons and campaign points that new customers had used up to their first order's day.
WITH first_day AS (
    SELECT user_id, CAST(MIN(created_at) + INTERVAL 9 HOUR AS DATE) AS first_order_day
    FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id
),
spent AS (
    SELECT user_id, CAST(used_at + INTERVAL 9 HOUR AS DATE) AS day, benefit AS coupon, 0 AS point
    FROM (SELECT DISTINCT * FROM issued_coupons) WHERE status = 'USED'
    UNION ALL
    SELECT g.user_id, CAST(u.used_at + INTERVAL 9 HOUR AS DATE), 0, u.used_points
    FROM (SELECT DISTINCT * FROM point_uses) AS u JOIN point_grants AS g ON g.grant_id = u.grant_id AND g.status = 11
),
won AS (SELECT first_order_day, COUNT(*) AS new_customers FROM first_day GROUP BY 1),
paid AS (
    SELECT first_order_day, SUM(coupon) AS coupon, SUM(point) AS point
    FROM first_day JOIN spent USING (user_id) WHERE day <= first_order_day GROUP BY 1
)
SELECT first_order_day, new_customers,
       CAST(COALESCE(coupon, 0) AS BIGINT) AS coupon_amount, CAST(COALESCE(point, 0) AS BIGINT) AS point_amount,
       CAST(COALESCE(coupon, 0) + COALESCE(point, 0) AS DOUBLE) / new_customers AS cost_per_customer
FROM won LEFT JOIN paid USING (first_order_day)
