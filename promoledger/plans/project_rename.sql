-- Point uses in report vocabulary.
WITH pu AS (SELECT DISTINCT * FROM point_uses)
SELECT use_id, grant_id, CAST(used_at + INTERVAL 9 HOUR AS DATE) AS used_day, used_points AS used_amount FROM pu
