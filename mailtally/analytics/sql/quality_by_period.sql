SELECT
    period_type,
    date_trunc(period_type, metric_date)::DATE AS period_start,
    count(*) AS total_rows,
    count(address) AS valid_emails,
    count(DISTINCT address) AS unique_addresses,
    count(DISTINCT (metric_date, address)) FILTER (address IS NOT NULL) AS daily_unique_sum
FROM ${dated_contact_rows}, unnest(['week', 'month', 'year']) periods(period_type)
GROUP BY ALL
