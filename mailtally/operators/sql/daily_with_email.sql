SELECT metric_date, with_email FROM ${metrics_daily}
