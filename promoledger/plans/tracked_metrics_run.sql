-- Outcome of every configured metric: a known type with the parameters it needs finishes,
-- an unknown type or a missing order number, grant window or coupon selection fails.
SELECT metric_name, run_order,
       CASE
           WHEN metric_type NOT IN ('used_amount', 'using_rate', 'first_funnel', 'order_funnel', 'point_campaign') THEN 'failed'
           WHEN metric_type = 'order_funnel' AND n_funnel IS NULL THEN 'failed'
           WHEN metric_type = 'point_campaign' AND (second_start_day IS NULL OR second_end_day IS NULL) THEN 'failed'
           WHEN metric_type IN ('used_amount', 'using_rate') AND coupon_ids IS NULL AND coupon_group_ids IS NULL THEN 'failed'
           ELSE 'ok'
       END AS outcome
FROM tracked_metrics
