-- User usage rate with users counted once per issue day and category.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons),
iss AS (
    SELECT CAST(ic.issued_at + INTERVAL 9 HOUR AS DATE) AS issued_day, ic.coupon_id, h.issue_kind, ic.benefit, ic.user_id, ic.status
    FROM ic
    JOIN coupons AS c ON c.coupon_id = ic.coupon_id
    JOIN coupon_issues AS h ON h.issued_id = ic.issued_id
    WHERE ic.issued_at >= TIMESTAMP '2024-03-03 15:00:00' AND ic.issued_at < TIMESTAMP '2024-03-17 15:00:00' AND c.coupon_group_id IN (1, 2, 3, 5)
),
lab AS (SELECT *, CASE WHEN coupon_id = 0 THEN 'outlier' WHEN issue_kind = 'REISSUE' THEN 'reissue' WHEN benefit >= 3000 THEN 'premium' ELSE 'basic' END AS category FROM iss),
cnt AS (
    SELECT issued_day, category, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS issued_users,
           CAST(COUNT(DISTINCT CASE WHEN status = 'USED' THEN user_id END) AS BIGINT) AS used_users
    FROM lab WHERE category <> 'outlier' GROUP BY issued_day, category
)
SELECT issued_day, category, issued_users, used_users, CASE WHEN issued_users = 0 OR issued_users IS NULL THEN 0.0 ELSE round_even(CAST(used_users AS DOUBLE) / CAST(issued_users AS DOUBLE) * 1000, 0) / 1000 END AS user_usage_rate FROM cnt
