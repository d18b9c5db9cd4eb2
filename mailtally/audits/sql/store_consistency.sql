SELECT
    'email_split' AS rule_name,
    count(*) AS checked,
    count(*) FILTER (with_email <> valid_emails + invalid_emails) AS violations
FROM stored_daily
UNION ALL
SELECT
    'valid_split',
    count(*),
    count(*) FILTER (valid_emails <> unique_valid_emails + duplicates_extra_rows)
FROM stored_daily
UNION ALL
SELECT 'sendable', count(*), count(*) FILTER (sendable_emails <> valid_emails) FROM stored_daily
UNION ALL
SELECT 'total', count(*), count(*) FILTER (total_rows < with_email) FROM stored_daily
UNION ALL
SELECT 'domain_sum', count(*), count(*) FILTER (coalesce(valid_emails, 0) <> coalesce(cnt, 0))
FROM stored_daily
FULL JOIN (SELECT metric_date, sum(cnt) AS cnt FROM stored_domains GROUP BY 1) USING (metric_date)
UNION ALL
SELECT 'history_dates', count(*), count(*) FILTER ((first_seen <= last_seen) IS NOT TRUE)
FROM stored_history
