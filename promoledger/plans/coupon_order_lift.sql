-- Every coupon issued from 15 January to 16 June 2024, paired with its holder's orders up to 14 days away.
WITH orders AS (
    SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL
),
issued AS (
    SELECT DISTINCT * FROM issued_coupons
    WHERE user_id IS NOT NULL AND CAST(issued_at + INTERVAL 9 HOUR AS DATE) BETWEEN DATE '2024-01-15' AND DATE '2024-06-16'
),
near AS (
    SELECT i.issued_id, o.created_at < i.issued_at AS earlier, o.paid_amount
    FROM issued AS i JOIN orders AS o ON o.user_id = i.user_id
    WHERE o.created_at >= i.issued_at - INTERVAL 14 DAY AND o.created_at < i.issued_at + INTERVAL 14 DAY
),
per_coupon AS (
    SELECT issued_id, COUNT(*) FILTER (WHERE earlier) AS orders_before, COUNT(*) FILTER (WHERE NOT earlier) AS orders_after,
           COALESCE(SUM(paid_amount) FILTER (WHERE earlier), 0) AS amount_before,
           COALESCE(SUM(paid_amount) FILTER (WHERE NOT earlier), 0) AS amount_after
    FROM near GROUP BY issued_id
)
SELECT coupon_id, COALESCE(status = 'USED', FALSE) AS redeemed, COUNT(*) AS issued_count,
       CAST(COALESCE(SUM(orders_before), 0) AS BIGINT) AS orders_before,
       CAST(COALESCE(SUM(orders_after), 0) AS BIGINT) AS orders_after,
       CAST(COALESCE(SUM(amount_before), 0) AS BIGINT) AS amount_before,
       CAST(COALESCE(SUM(amount_after), 0) AS BIGINT) AS amount_after,
       CAST(COALESCE(SUM(amount_after), 0) - COALESCE(SUM(amount_before), 0) AS DOUBLE) / COUNT(*) AS lift_per_coupon
FROM issued LEFT JOIN per_coupon USING (issued_id)
GROUP BY ALL
