SELECT metric_date, unique_valid_emails FROM ${metrics_daily}
