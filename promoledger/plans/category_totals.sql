-- Issuance measures re-summed by issue day and category.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons),
iss AS (
    SELECT CAST(ic.issued_at + INTERVAL 9 HOUR AS DATE) AS issued_day, ic.coupon_id, ic.min_order_amount, ic.benefit,
           h.issue_kind, ic.issued_id, ic.user_id, ic.status
    FROM ic
    JOIN coupons AS c ON c.coupon_id = ic.coupon_id
    JOIN coupon_issues AS h ON h.issued_id = ic.issued_id
    WHERE ic.issued_at >= TIMESTAMP '2024-03-03 15:00:00' AND ic.issued_at < TIMESTAMP '2024-03-17 15:00:00' AND c.coupon_group_id IN (1, 2, 3, 5)
),
grp AS (
    SELECT issued_day, coupon_id, min_order_amount, benefit, issue_kind,
           CAST(COUNT(issued_id) AS BIGINT) AS issued_count,
           CAST(COUNT(DISTINCT user_id) AS BIGINT) AS issued_users,
           CAST(SUM(CASE WHEN status = 'AVAILABLE' THEN 1 ELSE 0 END) AS BIGINT) AS available_count,
           CAST(SUM(CASE WHEN status = 'USED' THEN 1 ELSE 0 END) AS BIGINT) AS used_count,
           CAST(COUNT(DISTINCT CASE WHEN status = 'USED' THEN user_id END) AS BIGINT) AS used_users,
           CAST(SUM(CASE WHEN status = 'EXPIRED' THEN 1 ELSE 0 END) AS BIGINT) AS expired_count,
           CAST(SUM(CASE WHEN status NOT IN ('AVAILABLE', 'USED', 'EXPIRED') THEN 1 ELSE 0 END) AS BIGINT) AS other_count,
           CAST(SUM(CASE WHEN status = 'USED' THEN benefit ELSE 0 END) AS BIGINT) AS used_amount
    FROM iss
    GROUP BY issued_day, coupon_id, min_order_amount, benefit, issue_kind
),
lab AS (SELECT *, CASE WHEN coupon_id = 0 THEN 'outlier' WHEN issue_kind = 'REISSUE' THEN 'reissue' WHEN benefit >= 3000 THEN 'premium' ELSE 'basic' END AS category FROM grp),
tot AS (
    SELECT issued_day, category,
           CAST(SUM(issued_count) AS BIGINT) AS issued_count, CAST(SUM(issued_users) AS BIGINT) AS issued_users,
           CAST(SUM(available_count) AS BIGINT) AS available_count, CAST(SUM(used_count) AS BIGINT) AS used_count,
           CAST(SUM(used_users) AS BIGINT) AS used_users, CAST(SUM(expired_count) AS BIGINT) AS expired_count
    FROM lab WHERE category <> 'outlier'
    GROUP BY issued_day, category
),
usage AS (
    SELECT issued_day, category, issued_count, available_count, used_count,
           CASE WHEN issued_users = 0 OR issued_users IS NULL THEN 0.0 ELSE round_even(CAST(used_users AS DOUBLE) / CAST(issued_users AS DOUBLE) * 1000, 0) / 1000 END AS user_usage_rate,
           CASE WHEN issued_count = 0 OR issued_count IS NULL THEN 0.0 ELSE round_even(CAST(used_count AS DOUBLE) / CAST(issued_count AS DOUBLE) * 1000, 0) / 1000 END AS usage_rate
    FROM tot
)
SELECT * FROM tot
