SELECT
    date_min,
    date_max,
    count(metric_date) AS total,
    count(*) FILTER (has_email) AS with_email,
    count(address) AS valid,
    count(address) AS sendable,
    count(DISTINCT address) AS unique_sendable
FROM ${stored_bounds} LEFT JOIN ${contact_rows} ON metric_date BETWEEN date_min AND date_max
GROUP BY ALL
