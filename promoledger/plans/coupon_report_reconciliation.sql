-- Redeemed coupon value per day, split into what reports show, lose and repeat.
WITH redeemed AS (SELECT DISTINCT * FROM issued_coupons WHERE status = 'USED' AND used_at IS NOT NULL),
judged AS (
    SELECT CAST(used_at + INTERVAL 9 HOUR AS DATE) AS used_day, COALESCE(benefit, 0) AS benefit,
           EXISTS (SELECT 1 FROM coupons AS c WHERE c.coupon_id = r.coupon_id) AS listed,
           (SELECT COUNT(*) FROM coupon_issues AS h WHERE h.issued_id = r.issued_id) AS rows_in_history
    FROM redeemed AS r
),
reported AS (
    SELECT CAST(used_at + INTERVAL 9 HOUR AS DATE) AS used_day, SUM(benefit) AS amount
    FROM redeemed JOIN coupons USING (coupon_id) JOIN coupon_issues USING (issued_id) GROUP BY 1
)
SELECT used_day, COUNT(*) AS redeemed_count, CAST(SUM(benefit) AS BIGINT) AS redeemed_amount,
       CAST(COALESCE(MAX(amount), 0) AS BIGINT) AS reported_amount,
       CAST(COALESCE(SUM(benefit) FILTER (NOT listed), 0) AS BIGINT) AS no_catalog_amount,
       CAST(COALESCE(SUM(benefit) FILTER (listed AND rows_in_history = 0), 0) AS BIGINT) AS no_history_amount,
       CAST(COALESCE(SUM(benefit * (rows_in_history - 1)) FILTER (listed AND rows_in_history > 1), 0) AS BIGINT) AS repeated_amount
FROM judged LEFT JOIN reported USING (used_day) GROUP BY used_day
