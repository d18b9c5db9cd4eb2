WITH merged AS (
    SELECT
        email,
        coalesce(f.occurrences, s.occurrences) AS occurrences,
        least(f.first_seen, s.first_seen) AS first_seen,
        greatest(f.last_seen, s.last_seen) AS last_seen,
        s.updated_at,
        CASE
            WHEN s.email IS NULL THEN 'inserted'
            WHEN f.email IS NULL THEN 'kept'
            WHEN f.occurrences = s.occurrences
                AND f.first_seen >= s.first_seen
                AND f.last_seen <= s.last_seen THEN 'unchanged'
            ELSE 'updated'
        END AS outcome
    FROM stored_history s FULL JOIN ${email_history} f USING (email)
)
SELECT * REPLACE (
    if(outcome IN ('inserted', 'updated'), TIMESTAMP '2025-10-01 03:00:00', updated_at)
        AS updated_at
)
FROM merged
