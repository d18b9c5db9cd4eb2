-- The second run finds the overlapping days unchanged, so a day is stamped by its first run.
WITH fresh AS (
    SELECT
        *,
        if(metric_date <= '2025-09-20', '2025-09-21 03:00:00', '2025-10-01 03:00:00')::TIMESTAMP
            AS run_at
    FROM ${upsert_daily}
    WHERE metric_date BETWEEN '2025-09-01' AND '2025-09-30' AND outcome <> 'kept'
)
SELECT
    fresh.* EXCLUDE (outcome, run_at),
    if(outcome = 'inserted', run_at, created_at) AS created_at,
    if(outcome = 'unchanged', updated_at, run_at) AS updated_at
FROM fresh LEFT JOIN stored_daily stored ON fresh.metric_date = stored.metric_date
UNION ALL
SELECT * FROM stored_daily ANTI JOIN fresh USING (metric_date)
