SELECT * FROM ${metrics_daily} ORDER BY metric_date
