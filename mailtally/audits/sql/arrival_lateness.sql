WITH delays AS (
    SELECT DISTINCT message_id, agency, created_at, received_at::DATE - created_at::DATE AS delay
    FROM contact_feed
)
SELECT
    agency,
    count(*) AS messages,
    count(*) FILTER (created_at IS NULL) AS undated,
    count(*) FILTER (delay > 0) AS late,
    list(delay ORDER BY delay)[(95 * count(delay) + 99) // 100]::INT AS p95_delay_days,
    max(delay)::INT AS max_delay_days,
    min(created_at::DATE) FILTER (delay > 0) AS rerun_from
FROM delays
GROUP BY agency
