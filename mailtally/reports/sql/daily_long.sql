WITH stored_daily AS ${metrics_daily}
SELECT * FROM ${stored_series}
