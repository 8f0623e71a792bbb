-- Issued coupons of the listed coupon ids, one row per coupon.
SELECT DISTINCT * FROM issued_coupons WHERE coupon_id IN (1001, 1002, 1004)
