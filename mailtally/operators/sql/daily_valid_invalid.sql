SELECT metric_date, valid_emails, invalid_emails FROM ${metrics_daily}
