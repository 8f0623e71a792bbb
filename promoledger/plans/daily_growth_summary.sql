-- Headline growth measures per business day of the half-year.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL), ic AS (SELECT DISTINCT * FROM issued_coupons), pu AS (SELECT DISTINCT * FROM point_uses),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)),
su AS (SELECT CAST(created_at + INTERVAL 9 HOUR AS DATE) AS day, COUNT(*) AS n FROM users WHERE created_at >= TIMESTAMP '2023-12-31 15:00:00' AND created_at < TIMESTAMP '2024-06-30 15:00:00' GROUP BY 1),
od AS (SELECT CAST(created_at + INTERVAL 9 HOUR AS DATE) AS day, COUNT(*) AS n, COUNT(DISTINCT user_id) AS b FROM vo WHERE created_at >= TIMESTAMP '2023-12-31 15:00:00' AND created_at < TIMESTAMP '2024-06-30 15:00:00' GROUP BY 1),
fo AS (SELECT CAST(f + INTERVAL 9 HOUR AS DATE) AS day, COUNT(*) AS n FROM (SELECT user_id, MIN(created_at) AS f FROM vo GROUP BY 1) WHERE f >= TIMESTAMP '2023-12-31 15:00:00' AND f < TIMESTAMP '2024-06-30 15:00:00' GROUP BY 1),
ci AS (SELECT CAST(issued_at + INTERVAL 9 HOUR AS DATE) AS day, COUNT(*) AS n FROM ic WHERE issued_at >= TIMESTAMP '2023-12-31 15:00:00' AND issued_at < TIMESTAMP '2024-06-30 15:00:00' GROUP BY 1),
cu AS (SELECT CAST(used_at + INTERVAL 9 HOUR AS DATE) AS day, COUNT(*) AS n, COALESCE(SUM(benefit), 0) AS v FROM ic WHERE status = 'USED' AND used_at >= TIMESTAMP '2023-12-31 15:00:00' AND used_at < TIMESTAMP '2024-06-30 15:00:00' GROUP BY 1),
cp AS (SELECT CAST(used_at + INTERVAL 9 HOUR AS DATE) AS day, COALESCE(SUM(used_points), 0) AS n FROM pu
       WHERE used_at >= TIMESTAMP '2023-12-31 15:00:00' AND used_at < TIMESTAMP '2024-06-30 15:00:00' AND grant_id IN (SELECT grant_id FROM point_grants WHERE status = 11) GROUP BY 1)
SELECT cal.day,
       CAST(COALESCE(su.n, 0) AS BIGINT) AS signups, CAST(COALESCE(od.n, 0) AS BIGINT) AS valid_orders,
       CAST(COALESCE(od.b, 0) AS BIGINT) AS buyers, CAST(COALESCE(fo.n, 0) AS BIGINT) AS first_orders,
       CAST(COALESCE(ci.n, 0) AS BIGINT) AS coupons_issued, CAST(COALESCE(cu.n, 0) AS BIGINT) AS coupons_used,
       CAST(COALESCE(cu.v, 0) AS BIGINT) AS coupon_value_used, CAST(COALESCE(cp.n, 0) AS BIGINT) AS campaign_points
FROM cal
LEFT JOIN su ON su.day = cal.day LEFT JOIN od ON od.day = cal.day LEFT JOIN fo ON fo.day = cal.day
LEFT JOIN ci ON ci.day = cal.day LEFT JOIN cu ON cu.day = cal.day LEFT JOIN cp ON cp.day = cal.day
