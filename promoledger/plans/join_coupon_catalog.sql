-- Issued coupons with catalog name and group.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons)
SELECT ic.issued_id, ic.coupon_id, ic.user_id, ic.benefit, ic.status, ic.issued_at, ic.used_at, c.coupon_name, c.coupon_group_id
FROM ic JOIN coupons AS c ON c.coupon_id = ic.coupon_id
