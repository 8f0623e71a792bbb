-- Rows read and distinct ids per source table.
SELECT 'users' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_ids FROM users
UNION ALL
SELECT 'purchases' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_ids FROM purchases
UNION ALL
SELECT 'coupons' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT coupon_id) AS BIGINT) AS distinct_ids FROM coupons
UNION ALL
SELECT 'issued_coupons' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT issued_id) AS BIGINT) AS distinct_ids FROM issued_coupons
UNION ALL
SELECT 'coupon_issues' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT history_id) AS BIGINT) AS distinct_ids FROM coupon_issues
UNION ALL
SELECT 'point_grants' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT grant_id) AS BIGINT) AS distinct_ids FROM point_grants
UNION ALL
SELECT 'point_uses' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT use_id) AS BIGINT) AS distinct_ids FROM point_uses
