SELECT
    metric_date,
    count(address) AS valid_emails,
    count(address) FILTER (is_role) AS role_emails,
    count(address) FILTER (NOT is_role) AS sendable_emails,
    count(DISTINCT address) FILTER (NOT is_role) AS unique_sendable
FROM (SELECT *, regexp_matches(address, '^(info|noreply)@') AS is_role FROM ${dated_contact_rows})
GROUP BY metric_date
