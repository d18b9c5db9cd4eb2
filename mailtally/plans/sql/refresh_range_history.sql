WITH fresh AS (
    SELECT
        address AS email,
        count(*) AS occurrences,
        min(metric_date) AS first_seen,
        max(metric_date) AS last_seen
    FROM ${valid_contact_rows}
    WHERE metric_date BETWEEN '2025-09-01' AND '2025-09-30'
    GROUP BY address
)
SELECT
    email,
    coalesce(f.occurrences, s.occurrences) AS occurrences,
    least(f.first_seen, s.first_seen) AS first_seen,
    greatest(f.last_seen, s.last_seen) AS last_seen,
    CASE
        WHEN f.email IS NULL THEN s.updated_at
        WHEN f.occurrences = s.occurrences
            AND f.first_seen >= s.first_seen
            AND f.last_seen <= s.last_seen THEN s.updated_at
        ELSE TIMESTAMP '2025-10-01 03:00:00'
    END AS updated_at
FROM stored_history s FULL JOIN fresh f USING (email)
