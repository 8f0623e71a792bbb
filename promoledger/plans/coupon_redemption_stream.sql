-- Final daily redemptions after the whole stream of issued coupons.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons)
SELECT CAST(used_at + INTERVAL 9 HOUR AS DATE) AS used_day, CAST(COUNT(*) AS BIGINT) AS used_count, CAST(SUM(COALESCE(benefit, 0)) AS BIGINT) AS used_amount
FROM ic WHERE status = 'USED' AND used_at IS NOT NULL GROUP BY 1
