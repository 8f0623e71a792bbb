-- Day x category matrix of redeemed value of coupons 1001, 1002 and 1004, outliers removed.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons),
red AS (
    SELECT CAST(ic.used_at + INTERVAL 9 HOUR AS DATE) AS used_day, ic.coupon_id, h.issue_kind, ic.benefit, c.coupon_name
    FROM ic
    JOIN coupons AS c ON c.coupon_id = ic.coupon_id
    JOIN coupon_issues AS h ON h.issued_id = ic.issued_id
    WHERE ic.status = 'USED'
      AND ic.used_at >= TIMESTAMP '2024-03-03 15:00:00' AND ic.used_at < TIMESTAMP '2024-03-17 15:00:00'
      AND ic.coupon_id IN (1001, 1002, 1004)
),
agg AS (
    SELECT used_day, coupon_id, issue_kind, benefit, coupon_name, SUM(benefit) AS used_amount
    FROM red GROUP BY used_day, coupon_id, issue_kind, benefit, coupon_name
),
lab AS (
    SELECT *, CASE WHEN coupon_id = 0 THEN 'outlier' WHEN issue_kind = 'REISSUE' THEN 'reissue'
                   WHEN benefit >= 3000 THEN 'premium' ELSE 'basic' END AS category
    FROM agg
)
SELECT used_day,
       CAST(SUM(CASE WHEN category = 'basic' THEN COALESCE(used_amount, 0) ELSE 0 END) AS BIGINT) AS basic,
       CAST(SUM(CASE WHEN category = 'premium' THEN COALESCE(used_amount, 0) ELSE 0 END) AS BIGINT) AS premium,
       CAST(SUM(CASE WHEN category = 'reissue' THEN COALESCE(used_amount, 0) ELSE 0 END) AS BIGINT) AS reissue
FROM lab WHERE category <> 'outlier'
GROUP BY used_day
