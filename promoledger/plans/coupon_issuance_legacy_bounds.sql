-- Issuance with closed bounds that include the next local midnight.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons),
iss AS (
    SELECT CAST(ic.issued_at + INTERVAL 9 HOUR AS DATE) AS issued_day, ic.coupon_id, ic.min_order_amount, ic.benefit,
           h.issue_kind, ic.issued_id, ic.user_id, ic.status
    FROM ic
    JOIN coupons AS c ON c.coupon_id = ic.coupon_id
    JOIN coupon_issues AS h ON h.issued_id = ic.issued_id
    WHERE ic.issued_at BETWEEN TIMESTAMP '2024-03-03 15:00:00' AND TIMESTAMP '2024-03-17 15:00:00' AND c.coupon_group_id IN (1, 2, 3, 5)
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
)
SELECT * FROM grp
