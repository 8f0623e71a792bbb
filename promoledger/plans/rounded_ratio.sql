-- Share of issued coupons now used per issue day, rounded half to even.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons),
d AS (
    SELECT CAST(issued_at + INTERVAL 9 HOUR AS DATE) AS issued_day, COUNT(*) AS issued_count,
           SUM(CASE WHEN status = 'USED' THEN 1 ELSE 0 END) AS used_count
    FROM ic GROUP BY 1
)
SELECT issued_day, CAST(issued_count AS BIGINT) AS issued_count, CAST(used_count AS BIGINT) AS used_count,
       CASE WHEN issued_count = 0 OR issued_count IS NULL THEN 0.0 ELSE round_even(CAST(used_count AS DOUBLE) / CAST(issued_count AS DOUBLE) * 1000, 0) / 1000 END AS usage_rate
FROM d
