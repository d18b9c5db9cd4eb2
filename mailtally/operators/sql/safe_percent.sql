SELECT metric_date, coalesce(100 * valid_emails / nullif(with_email, 0), 0) AS valid_pct
FROM ${metrics_daily}
