WITH fresh AS (
    SELECT
        address AS email,
        count(*) AS occurrences,
        min(created_at::DATE) AS first_seen,
        max(created_at::DATE) AS last_seen
    FROM ${feed_messages}
    WHERE address IS NOT NULL AND created_at IS NOT NULL
    GROUP BY address
)
SELECT
    email,
    coalesce(s.occurrences, 0) + coalesce(f.occurrences, 0) AS occurrences,
    least(s.first_seen, f.first_seen) AS first_seen,
    greatest(s.last_seen, f.last_seen) AS last_seen
FROM stored_history s FULL JOIN fresh f USING (email)
