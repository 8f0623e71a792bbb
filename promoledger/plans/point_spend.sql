-- Daily spend from campaign grants of the window and the eight days before.
WITH pu AS (SELECT DISTINCT * FROM point_uses)
SELECT CAST(u.used_at + INTERVAL 9 HOUR AS DATE) AS used_day, CAST(SUM(u.used_points) AS BIGINT) AS used_amount
FROM pu AS u
WHERE u.used_at >= TIMESTAMP '2024-03-03 15:00:00' AND u.used_at < TIMESTAMP '2024-03-17 15:00:00' AND u.grant_id IN (
    SELECT grant_id FROM point_grants
    WHERE status = 11 AND granted_at >= TIMESTAMP '2024-02-24 15:00:00' AND granted_at < TIMESTAMP '2024-03-17 15:00:00')
GROUP BY 1
