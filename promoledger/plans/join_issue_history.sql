-- History rows with their coupon's id, benefit and status.
WITH ic AS (SELECT DISTINCT * FROM issued_coupons)
SELECT h.history_id, h.issued_id, h.issue_kind, ic.coupon_id, ic.benefit, ic.status
FROM coupon_issues AS h JOIN ic ON ic.issued_id = h.issued_id
