SELECT
    'daily' AS table_name,
    count(*) AS row_count,
    coalesce(sum(total_rows), 0)::BIGINT AS measure_sum,
    2 * count(*) - count(total_opens) - count(total_clicks) AS null_cells,
    0::BIGINT AS text_chars,
    min(metric_date) AS first_day,
    max(metric_date) AS last_day
FROM stored_daily
UNION ALL
SELECT
    'domains',
    count(*),
    coalesce(sum(cnt), 0)::BIGINT,
    0,
    coalesce(sum(length(domain)), 0)::BIGINT,
    min(metric_date),
    max(metric_date)
FROM stored_domains
UNION ALL
SELECT
    'history',
    count(*),
    coalesce(sum(occurrences), 0)::BIGINT,
    2 * count(*) - count(first_seen) - count(last_seen),
    coalesce(sum(length(email)), 0)::BIGINT,
    min(first_seen),
    max(last_seen)
FROM stored_history
