SELECT
    parsed_day AS metric_date,
    count(*) AS total_rows,
    count(*) FILTER (has_email) AS with_email,
    count(address) AS valid_emails,
    count(*) FILTER (has_email AND address IS NULL) AS invalid_emails,
    count(address) - count(DISTINCT address) AS duplicates_extra_rows,
    count(DISTINCT address) AS unique_valid_emails,
    count(address) AS sendable_emails,
    0::DOUBLE AS total_opens,
    0::DOUBLE AS total_clicks
FROM ${referral_rows}
WHERE parsed_day IS NOT NULL
GROUP BY parsed_day
