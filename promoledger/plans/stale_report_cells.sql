-- Stored figures of the usage and funnel sheets that differ from what the sources say now.
WITH orders AS (
    SELECT DISTINCT order_id, user_id, created_at, CAST(created_at + INTERVAL 9 HOUR AS DATE) AS day
    FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL
),
ranked AS (
    SELECT user_id, day, ROW_NUMBER() OVER w AS n, LEAD(day) OVER w AS next_day
    FROM orders WINDOW w AS (PARTITION BY user_id ORDER BY created_at, order_id)
),
funnels AS (
    SELECT 'repeat_funnel_n' || n AS sheet, day, date_diff('day', day, next_day) AS gap FROM ranked WHERE n IN (2, 3)
    UNION ALL
    SELECT 'signup_funnel', CAST(u.created_at + INTERVAL 9 HOUR AS DATE),
           date_diff('day', CAST(u.created_at + INTERVAL 9 HOUR AS DATE), r.day)
    FROM users AS u LEFT JOIN ranked AS r ON r.user_id = u.user_id AND r.n = 1 WHERE u.level = 1 AND u.created_at IS NOT NULL
),
usage_rows AS (
    SELECT CAST(i.issued_at + INTERVAL 9 HOUR AS DATE) AS day, i.coupon_id, i.benefit, i.min_order_amount, h.issue_kind,
           COUNT(*) AS issued, COUNT(DISTINCT i.user_id) AS holders,
           COUNT(*) FILTER (i.status = 'AVAILABLE') AS available, COUNT(*) FILTER (i.status = 'USED') AS used,
           COUNT(DISTINCT i.user_id) FILTER (i.status = 'USED') AS users
    FROM (SELECT DISTINCT * FROM issued_coupons) AS i
    JOIN coupons AS c ON c.coupon_id = i.coupon_id AND c.coupon_group_id IN (1, 2, 3, 5)
    JOIN coupon_issues AS h ON h.issued_id = i.issued_id
    GROUP BY ALL
),
usage AS (
    SELECT day, CASE WHEN issue_kind = 'REISSUE' THEN 'reissue' WHEN benefit >= 3000 THEN 'premium' ELSE 'basic' END AS block,
           SUM(issued) AS issued, SUM(available) AS available, SUM(used) AS used, SUM(holders) AS holders, SUM(users) AS users
    FROM usage_rows WHERE coupon_id <> 0 AND day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY ALL
),
current AS (
    SELECT sheet, day, NULL AS block, header, COUNT(*) FILTER (gap <= days OR days IS NULL) AS value
    FROM funnels
    JOIN (VALUES ('cohort_size', NULL, TRUE), ('within_4d', 4, TRUE), ('within_7d', 7, TRUE), ('within_10d', 10, TRUE), ('within_14d', 14, FALSE))
         AS h(header, days, in_signups) ON in_signups OR sheet <> 'signup_funnel'
    GROUP BY ALL
    UNION ALL
    SELECT 'coupon_usage', day, block, UNNEST(['issued_count', 'available_count', 'used_count', 'user_usage_rate', 'usage_rate']),
           UNNEST([issued, available, used, COALESCE(round_even(users / NULLIF(holders, 0) * 1000, 0) / 1000, 0), round_even(used / issued * 1000, 0) / 1000])
    FROM usage
)
SELECT s.sheet_name, s.row_day, s.block, s.header, s.cell_value AS stored_value, CAST(COALESCE(c.value, 0) AS DOUBLE) AS current_value
FROM report_cells AS s
LEFT JOIN current AS c ON c.sheet = s.sheet_name AND c.day = s.row_day AND c.block IS NOT DISTINCT FROM s.block AND c.header = s.header
WHERE s.cell_value IS NOT NULL AND s.row_day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND (s.sheet_name, COALESCE(s.block, '-'), s.header) IN (SELECT (sheet, COALESCE(block, '-'), header) FROM current)
  AND s.cell_value <> COALESCE(c.value, 0)
