WITH marked AS (
    SELECT
        address,
        received_at,
        lag(received_at) OVER (PARTITION BY address ORDER BY received_at) AS previous_at,
        coalesce(received_at > previous_at + INTERVAL 30 MINUTE, true) AS starts_burst
    FROM ${feed_messages}
    WHERE address IS NOT NULL
),
bursts AS (
    SELECT *, sum(starts_burst::INT) OVER (PARTITION BY address ORDER BY received_at) AS burst
    FROM marked
)
SELECT
    address AS email,
    min(received_at) AS burst_start,
    max(received_at) AS burst_end,
    count(*) AS messages
FROM bursts
GROUP BY address, burst
HAVING count(*) > 1
