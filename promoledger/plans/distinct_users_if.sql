-- Distinct holders of used coupons per issue day.
SELECT CAST(issued_at + INTERVAL 9 HOUR AS DATE) AS issued_day, CAST(COUNT(DISTINCT CASE WHEN status = 'USED' THEN user_id END) AS BIGINT) AS used_users FROM issued_coupons GROUP BY 1
