-- Rows checked and failed per check of the source tables.
WITH orders AS (SELECT DISTINCT * FROM purchases),
issued AS (SELECT DISTINCT * FROM issued_coupons),
uses AS (SELECT DISTINCT * FROM point_uses)
SELECT 'purchases' AS table_name, 'repeated_rows' AS check_name, COUNT(*) AS checked_rows, COUNT(*) - COUNT(DISTINCT order_id) AS failed_rows FROM purchases
UNION ALL SELECT 'purchases', 'missing_user', COUNT(*), COUNT(*) FILTER (WHERE user_id IS NULL) FROM orders
UNION ALL SELECT 'purchases', 'unknown_user', COUNT(*), COUNT(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)) FROM orders
UNION ALL SELECT 'purchases', 'missing_time', COUNT(*), COUNT(*) FILTER (WHERE created_at IS NULL) FROM orders
UNION ALL SELECT 'users', 'missing_time', COUNT(*), COUNT(*) FILTER (WHERE created_at IS NULL) FROM users
UNION ALL SELECT 'issued_coupons', 'repeated_rows', COUNT(*), COUNT(*) - COUNT(DISTINCT issued_id) FROM issued_coupons
UNION ALL SELECT 'issued_coupons', 'unknown_coupon', COUNT(*), COUNT(*) FILTER (WHERE coupon_id NOT IN (SELECT coupon_id FROM coupons)) FROM issued
UNION ALL SELECT 'issued_coupons', 'no_history', COUNT(*), COUNT(*) FILTER (WHERE issued_id NOT IN (SELECT issued_id FROM coupon_issues)) FROM issued
UNION ALL SELECT 'issued_coupons', 'used_without_time', COUNT(*), COUNT(*) FILTER (WHERE status = 'USED' AND used_at IS NULL) FROM issued
UNION ALL SELECT 'issued_coupons', 'used_before_issue', COUNT(*), COUNT(*) FILTER (WHERE used_at < issued_at) FROM issued
UNION ALL SELECT 'coupon_issues', 'unknown_issued_coupon', COUNT(*), COUNT(*) FILTER (WHERE issued_id NOT IN (SELECT issued_id FROM issued_coupons)) FROM coupon_issues
UNION ALL SELECT 'point_uses', 'repeated_rows', COUNT(*), COUNT(*) - COUNT(DISTINCT use_id) FROM point_uses
UNION ALL SELECT 'point_uses', 'unknown_grant', COUNT(*), COUNT(*) FILTER (WHERE grant_id NOT IN (SELECT grant_id FROM point_grants)) FROM uses
UNION ALL SELECT 'point_uses', 'used_before_grant', COUNT(*), COUNT(*) FILTER (WHERE used_at < (SELECT granted_at FROM point_grants AS g WHERE g.grant_id = uses.grant_id)) FROM uses
