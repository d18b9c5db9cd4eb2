WITH no_domains AS (FROM stored_domains WHERE false)
SELECT * FROM (WITH stored_domains AS (FROM no_domains) SELECT * FROM ${scan_metric_tables})
