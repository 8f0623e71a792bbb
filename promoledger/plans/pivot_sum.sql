-- Redeemed value per redemption day with one column per issue kind.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons),
r AS (
    SELECT CAST(ic.used_at + INTERVAL 9 HOUR AS DATE) AS used_day, h.issue_kind, ic.benefit
    FROM ic JOIN coupon_issues AS h ON h.issued_id = ic.issued_id
    WHERE ic.status = 'USED' AND ic.used_at IS NOT NULL AND h.issue_kind IN ('ADMIN', 'AUTO', 'DOWNLOAD', 'REISSUE')
)
SELECT used_day,
       CAST(COALESCE(SUM(CASE WHEN issue_kind = 'ADMIN' THEN benefit END), 0) AS BIGINT) AS ADMIN, CAST(COALESCE(SUM(CASE WHEN issue_kind = 'AUTO' THEN benefit END), 0) AS BIGINT) AS AUTO, CAST(COALESCE(SUM(CASE WHEN issue_kind = 'DOWNLOAD' THEN benefit END), 0) AS BIGINT) AS DOWNLOAD, CAST(COALESCE(SUM(CASE WHEN issue_kind = 'REISSUE' THEN benefit END), 0) AS BIGINT) AS REISSUE
FROM r GROUP BY used_day
