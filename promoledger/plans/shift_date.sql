-- UTC bounds, lookback day and text dates of every configured window.
SELECT metric_name,
       CAST(start_day AS TIMESTAMP) - INTERVAL 9 HOUR AS lower_bound,
       CAST(end_day AS TIMESTAMP) + INTERVAL 15 HOUR AS upper_bound,
       CAST(start_day - INTERVAL 8 DAY AS DATE) AS lookback_day,
       strftime(start_day - INTERVAL 1 DAY, '%Y-%m-%d') AS prior_day_text
FROM tracked_metrics
