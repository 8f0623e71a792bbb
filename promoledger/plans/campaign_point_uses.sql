-- Uses of campaign grants.
WITH pu AS (SELECT DISTINCT * FROM point_uses)
SELECT * FROM pu WHERE grant_id IN (SELECT grant_id FROM point_grants WHERE status = 11)
