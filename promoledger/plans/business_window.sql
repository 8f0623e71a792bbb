-- Stored orders whose time is in the window.
SELECT * FROM purchases WHERE created_at >= TIMESTAMP '2024-03-03 15:00:00' AND created_at < TIMESTAMP '2024-03-17 15:00:00'
