-- Final daily campaign spend after the whole stream of uses.
WITH pu AS (SELECT DISTINCT * FROM point_uses)
SELECT CAST(used_at + INTERVAL 9 HOUR AS DATE) AS used_day, CAST(SUM(used_points) AS BIGINT) AS used_amount
FROM pu WHERE grant_id IN (SELECT grant_id FROM point_grants WHERE status = 11) GROUP BY 1
