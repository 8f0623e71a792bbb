-- Distinct buyers with a valid order in the window.
WITH vo AS (SELECT DISTINCT * FROM purchases WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT DISTINCT user_id FROM vo WHERE created_at >= TIMESTAMP '2024-03-03 15:00:00' AND created_at < TIMESTAMP '2024-03-17 15:00:00'
