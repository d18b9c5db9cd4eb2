SELECT
    metric_date,
    outcome,
    if(outcome = 'inserted', TIMESTAMP '2025-10-01 03:00:00', created_at) AS created_at,
    if(outcome IN ('inserted', 'updated'), TIMESTAMP '2025-10-01 03:00:00', updated_at)
        AS updated_at
FROM ${upsert_daily} LEFT JOIN stored_daily USING (metric_date)
