-- Per grant day: campaign grants made, ever used, points spent and usage rate.
WITH pu AS (SELECT DISTINCT * FROM point_uses),
g AS (
    SELECT grant_id, CAST(granted_at + INTERVAL 9 HOUR AS DATE) AS granted_day FROM point_grants
    WHERE status = 11 AND granted_at >= TIMESTAMP '2024-02-18 15:00:00' AND granted_at < TIMESTAMP '2024-03-03 15:00:00'
),
per AS (
    SELECT g.granted_day, g.grant_id, COUNT(u.use_id) AS uses, SUM(u.used_points) AS points
    FROM g LEFT JOIN pu AS u ON u.grant_id = g.grant_id GROUP BY 1, 2
),
d AS (
    SELECT granted_day, COUNT(*) AS granted_count, SUM(CASE WHEN uses > 0 THEN 1 ELSE 0 END) AS used_count,
           COALESCE(SUM(points), 0) AS used_amount
    FROM per GROUP BY 1
)
SELECT granted_day, CAST(granted_count AS BIGINT) AS granted_count, CAST(used_count AS BIGINT) AS used_count,
       CAST(used_amount AS BIGINT) AS used_amount, CASE WHEN granted_count = 0 OR granted_count IS NULL THEN 0.0 ELSE round_even(CAST(used_count AS DOUBLE) / CAST(granted_count AS DOUBLE) * 1000, 0) / 1000 END AS usage_rate
FROM d
