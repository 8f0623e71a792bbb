-- Points granted, used and outstanding at the end of every day, per grant type.
WITH changes AS (
    SELECT status, CAST(granted_at + INTERVAL 9 HOUR AS DATE) AS day, granted_points AS granted, 0 AS used FROM point_grants
    UNION ALL
    SELECT g.status, CAST(u.used_at + INTERVAL 9 HOUR AS DATE), 0, u.used_points
    FROM (SELECT DISTINCT * FROM point_uses) AS u JOIN point_grants AS g ON g.grant_id = u.grant_id
),
days AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM changes),
types AS (SELECT DISTINCT status FROM point_grants)
SELECT t.status, d.day,
       CAST(COALESCE(SUM(c.granted) FILTER (WHERE c.day = d.day), 0) AS BIGINT) AS granted_points,
       CAST(COALESCE(SUM(c.used) FILTER (WHERE c.day = d.day), 0) AS BIGINT) AS used_points,
       CAST(COALESCE(SUM(c.granted), 0) - COALESCE(SUM(c.used), 0) AS BIGINT) AS outstanding_points
FROM types AS t CROSS JOIN days AS d
LEFT JOIN changes AS c ON c.status IS NOT DISTINCT FROM t.status AND c.day <= d.day
GROUP BY t.status, d.day
