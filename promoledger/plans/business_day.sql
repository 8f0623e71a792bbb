-- Business day of every stored order row.
SELECT order_id, created_at, CAST(created_at + INTERVAL 9 HOUR AS DATE) AS business_day FROM purchases
