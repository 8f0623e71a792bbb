-- Point spend on every day of the window.
WITH pu AS (SELECT DISTINCT * FROM point_uses),
s AS (
    SELECT CAST(u.used_at + INTERVAL 9 HOUR AS DATE) AS used_day, SUM(u.used_points) AS used_amount
    FROM pu AS u
    WHERE u.used_at >= TIMESTAMP '2024-03-03 15:00:00' AND u.used_at < TIMESTAMP '2024-03-17 15:00:00' AND u.grant_id IN (
        SELECT grant_id FROM point_grants
        WHERE status = 11 AND granted_at >= TIMESTAMP '2024-02-24 15:00:00' AND granted_at < TIMESTAMP '2024-03-17 15:00:00')
    GROUP BY 1
),
cal AS (SELECT CAST(d AS DATE) AS used_day FROM range(DATE '2024-03-04', DATE '2024-03-18', INTERVAL 1 DAY) AS t(d))
SELECT cal.used_day, CAST(COALESCE(s.used_amount, 0) AS BIGINT) AS used_amount FROM cal LEFT JOIN s ON s.used_day = cal.used_day
