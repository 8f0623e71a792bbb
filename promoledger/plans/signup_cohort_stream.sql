-- Final daily signups after the whole stream of accounts.
SELECT CAST(created_at + INTERVAL 9 HOUR AS DATE) AS cohort_day, CAST(COUNT(*) AS BIGINT) AS signups,
       CAST(SUM(CASE WHEN level = 1 THEN 1 ELSE 0 END) AS BIGINT) AS level1_signups
FROM users WHERE created_at IS NOT NULL GROUP BY 1
