-- Cumulative spending per customer by month of first order and months since.
WITH orders AS (
    SELECT user_id, paid_amount, CAST(date_trunc('month', created_at + INTERVAL 9 HOUR) AS DATE) AS month
    FROM (SELECT DISTINCT * FROM purchases) WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL
),
cohort AS (SELECT user_id, MIN(month) AS cohort_month FROM orders GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS customers FROM cohort GROUP BY 1),
months AS (
    SELECT cohort_month, customers, CAST(k AS INTEGER) AS month_offset,
           CAST(cohort_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month
    FROM sizes, (SELECT MAX(month) AS final FROM orders), LATERAL (SELECT UNNEST(range(0, date_diff('month', cohort_month, final) + 1)) AS k)
),
spent AS (
    SELECT cohort_month, month, COUNT(DISTINCT user_id) AS active, SUM(paid_amount) AS paid
    FROM orders JOIN cohort USING (user_id) GROUP BY 1, 2
),
filled AS (
    SELECT cohort_month, month_offset, customers, COALESCE(active, 0) AS active_customers, CAST(COALESCE(paid, 0) AS BIGINT) AS paid_amount
    FROM months LEFT JOIN spent USING (cohort_month, month)
)
SELECT *, CAST(SUM(paid_amount) OVER so_far AS BIGINT) AS cumulative_amount, CAST(SUM(paid_amount) OVER so_far AS DOUBLE) / customers AS value_per_customer
FROM filled WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_offset)
