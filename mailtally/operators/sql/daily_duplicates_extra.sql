SELECT metric_date, duplicates_extra_rows FROM ${metrics_daily}
