SELECT
    range_form,
    count(*) FILTER (passes) AS row_count,
    min(created_at) FILTER (passes) AS earliest,
    max(created_at) FILTER (passes) AS latest
FROM (VALUES ('both'), ('start'), ('end'), ('none')) forms(range_form)
LEFT JOIN (
    SELECT
        created_at,
        unnest(['both', 'start', 'end', 'none']) AS range_form,
        unnest([
            created_at::DATE BETWEEN '2025-09-01' AND '2025-09-30',
            created_at::DATE >= '2025-09-01',
            created_at::DATE <= '2025-09-30',
            true
        ]) AS passes
    FROM contacts
) USING (range_form)
GROUP BY ALL
