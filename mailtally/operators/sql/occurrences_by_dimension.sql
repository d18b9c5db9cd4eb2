SELECT
    lower(replace(email, 'İ', 'i' || chr(775))) AS email,
    agency,
    destination,
    activation,
    locator,
    created_at::DATE AS metric_date,
    count(*) AS occurrences
FROM ${project_detail}
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
