-- The first and last stored day.
SELECT min(metric_date) AS date_min, max(metric_date) AS date_max FROM stored_daily
