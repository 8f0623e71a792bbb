-- Per use day: uses, uses with an amount, points spent.
WITH pu AS (SELECT DISTINCT * FROM point_uses)
SELECT CAST(used_at + INTERVAL 9 HOUR AS DATE) AS used_day, CAST(COUNT(*) AS BIGINT) AS use_count, CAST(COUNT(used_points) AS BIGINT) AS points_count,
       CAST(SUM(used_points) AS BIGINT) AS used_points
FROM pu GROUP BY 1
