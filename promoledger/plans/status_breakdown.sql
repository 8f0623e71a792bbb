-- Coupons per issue day by current status.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons)
SELECT CAST(issued_at + INTERVAL 9 HOUR AS DATE) AS issued_day,
       CAST(COUNT(*) AS BIGINT) AS issued_count,
       CAST(SUM(CASE WHEN status = 'AVAILABLE' THEN 1 ELSE 0 END) AS BIGINT) AS available_count,
       CAST(SUM(CASE WHEN status = 'USED' THEN 1 ELSE 0 END) AS BIGINT) AS used_count,
       CAST(SUM(CASE WHEN status = 'EXPIRED' THEN 1 ELSE 0 END) AS BIGINT) AS expired_count,
       CAST(SUM(CASE WHEN status NOT IN ('AVAILABLE', 'USED', 'EXPIRED') THEN 1 ELSE 0 END) AS BIGINT) AS other_count,
       CAST(COALESCE(SUM(CASE WHEN status = 'USED' THEN benefit END), 0) AS BIGINT) AS used_amount
FROM ic GROUP BY 1
