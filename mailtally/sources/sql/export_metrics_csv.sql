SELECT * FROM ${scan_metric_tables}
