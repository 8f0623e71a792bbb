-- Distinct coupon holders per issue day.
SELECT CAST(issued_at + INTERVAL 9 HOUR AS DATE) AS issued_day, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS issued_users FROM issued_coupons GROUP BY 1
