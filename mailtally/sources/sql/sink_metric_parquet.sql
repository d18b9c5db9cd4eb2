WITH stored_daily AS ${metrics_daily},
stored_domains AS ${domains_daily},
stored_history AS ${email_history}
SELECT * FROM ${scan_metric_tables}
