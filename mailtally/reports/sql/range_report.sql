SELECT
    'kpi' AS section,
    unnest(['total', 'with_email', 'valid', 'sendable', 'unique']) AS label,
    unnest([total, with_email, valid, sendable, unique_sendable])::DOUBLE AS value
FROM ${range_kpis}
UNION ALL SELECT 'pct', category, pct FROM ${range_percentages}
UNION ALL SELECT 'reason', reason, cnt_reference FROM ${range_dq_breakdown}
UNION ALL SELECT 'domain', * FROM ${top_domains_range}
UNION ALL SELECT 'repeated', * FROM ${top_duplicates_range}
