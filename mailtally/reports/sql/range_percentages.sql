SELECT category, coalesce(100 * part / nullif(whole, 0), 0) AS pct
FROM (
    SELECT
        unnest(['total', 'with_email', 'valid', 'sendable', 'unique']) AS category,
        unnest([total, with_email, valid, sendable, unique_sendable]) AS part,
        unnest([total, total, with_email, total, total]) AS whole
    FROM ${range_kpis}
)
