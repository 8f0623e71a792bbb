-- Redemption rows with their coupon category.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons),
red AS (
    SELECT CAST(ic.used_at + INTERVAL 9 HOUR AS DATE) AS used_day, ic.coupon_id AS dim, h.issue_kind, ic.benefit, c.coupon_name
    FROM ic
    JOIN coupons AS c ON c.coupon_id = ic.coupon_id
    JOIN coupon_issues AS h ON h.issued_id = ic.issued_id
    WHERE ic.status = 'USED' AND ic.used_at >= TIMESTAMP '2024-03-03 15:00:00' AND ic.used_at < TIMESTAMP '2024-03-17 15:00:00' AND c.coupon_group_id IN (1, 2, 3, 5)
),
agg AS (
    SELECT used_day, dim AS coupon_id, issue_kind, benefit, coupon_name,
           CAST(COUNT(*) AS BIGINT) AS used_count, CAST(SUM(benefit) AS BIGINT) AS used_amount
    FROM red GROUP BY used_day, dim, issue_kind, benefit, coupon_name
)
SELECT *, CASE WHEN coupon_id = 0 THEN 'outlier' WHEN issue_kind = 'REISSUE' THEN 'reissue' WHEN benefit >= 3000 THEN 'premium' ELSE 'basic' END AS category FROM agg
