-- Final weekly-backfilled campaign spend per day of the half-year.
WITH pu AS (SELECT DISTINCT * FROM point_uses),
cal AS (SELECT CAST(d AS DATE) AS row_day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)),
u AS (
    SELECT use_id, grant_id, used_points, CAST(used_at + INTERVAL 9 HOUR AS DATE) AS used_day,
           CAST(floor(date_diff('day', DATE '2024-01-01', CAST(used_at + INTERVAL 9 HOUR AS DATE)) / 7) AS INTEGER) AS week
    FROM pu WHERE used_at >= TIMESTAMP '2023-12-31 15:00:00' AND used_at < TIMESTAMP '2024-06-30 15:00:00'
),
g AS (SELECT grant_id, CAST(granted_at + INTERVAL 9 HOUR AS DATE) AS grant_day FROM point_grants WHERE status = 11),
s AS (
    SELECT u.used_day, SUM(u.used_points) AS used_amount
    FROM u JOIN g ON g.grant_id = u.grant_id
    WHERE g.grant_day >= DATE '2024-01-01' + INTERVAL (u.week * 7 - 8) DAY
      AND g.grant_day <= DATE '2024-01-01' + INTERVAL (u.week * 7 + 6) DAY
    GROUP BY 1
)
SELECT cal.row_day, CAST(COALESCE(s.used_amount, 0) AS BIGINT) AS used_amount FROM cal LEFT JOIN s ON s.used_day = cal.row_day
