-- Grants of the window extended eight days back.
SELECT * FROM point_grants WHERE granted_at >= TIMESTAMP '2024-02-24 15:00:00' AND granted_at < TIMESTAMP '2024-03-17 15:00:00'
