SELECT
    address AS email,
    count(*) AS occurrences,
    min(metric_date) AS first_seen,
    max(metric_date) AS last_seen
FROM ${dated_contact_rows}
WHERE address IS NOT NULL
GROUP BY address
