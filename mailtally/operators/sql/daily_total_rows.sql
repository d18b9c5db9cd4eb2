SELECT metric_date, total_rows FROM ${metrics_daily}
