SELECT
    'daily' AS table_name,
    count(*) AS row_count,
    coalesce(sum(total_rows), 0)::BIGINT AS measure_sum,
    count(*) FILTER (outcome = 'kept') AS kept_rows
FROM ${upsert_daily}
UNION ALL
SELECT
    'domains',
    count(*),
    coalesce(sum(cnt), 0)::BIGINT,
    count(*) - (SELECT count(*) FROM ${domains_daily})
FROM ${upsert_domains}
UNION ALL
SELECT
    'history',
    count(*),
    coalesce(sum(occurrences), 0)::BIGINT,
    count(*) FILTER (outcome = 'kept')
FROM ${upsert_email_history}
