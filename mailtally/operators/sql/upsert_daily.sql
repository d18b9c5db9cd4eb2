WITH fresh AS ${metrics_daily},
stored AS (SELECT * EXCLUDE (created_at, updated_at) FROM stored_daily)
SELECT
    fresh.*,
    CASE
        WHEN stored.metric_date IS NULL THEN 'inserted'
        WHEN stored IS NOT DISTINCT FROM fresh THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM fresh LEFT JOIN stored ON fresh.metric_date = stored.metric_date
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN fresh USING (metric_date)
