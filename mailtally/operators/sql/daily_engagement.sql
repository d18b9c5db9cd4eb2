SELECT metric_date, total_opens, total_clicks FROM ${metrics_daily}
