WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start
    FROM ${feed_messages}, unnest([0, 15, 30, 45]) starts(back)
)
SELECT
    window_start,
    agency,
    count(*) AS messages,
    count(address) AS valid_emails,
    count(*) FILTER (NOT has_email) AS empty_emails,
    count(*) FILTER (has_email AND address IS NULL) AS invalid_emails,
    coalesce(100 * valid_emails / nullif(valid_emails + invalid_emails, 0), 0) AS valid_pct
FROM placed
GROUP BY window_start, agency
