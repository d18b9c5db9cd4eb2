SELECT metric_date, sendable_emails FROM ${metrics_daily}
