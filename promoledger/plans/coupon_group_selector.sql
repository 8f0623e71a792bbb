-- Issued coupons of groups 2 and 3 with their group.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons)
SELECT ic.*, c.coupon_group_id FROM ic JOIN coupons AS c ON c.coupon_id = ic.coupon_id
WHERE c.coupon_group_id IN (2, 3)
