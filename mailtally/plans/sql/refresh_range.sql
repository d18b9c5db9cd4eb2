WITH fresh AS (FROM ${metrics_daily} WHERE metric_date BETWEEN '2025-09-01' AND '2025-09-30')
SELECT * FROM fresh
UNION ALL
SELECT * EXCLUDE (created_at, updated_at) FROM stored_daily ANTI JOIN fresh USING (metric_date)
