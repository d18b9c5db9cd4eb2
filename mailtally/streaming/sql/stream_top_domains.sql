WITH counts AS (
    SELECT created_at::DATE AS metric_date, domain, count(*) AS cnt
    FROM ${feed_messages}
    WHERE address IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    metric_date,
    row_number() OVER (PARTITION BY metric_date ORDER BY cnt DESC, domain)::INT AS place,
    domain,
    cnt
FROM counts
QUALIFY place <= 10
