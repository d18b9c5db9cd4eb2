WITH gaps AS (
    SELECT
        address,
        epoch_us(created_at)
        - lag(epoch_us(created_at)) OVER (PARTITION BY address ORDER BY created_at) AS micros
    FROM ${dated_contact_rows}
    WHERE address IS NOT NULL
)
SELECT
    address AS email,
    count(*) FILTER (micros <= 3600e6) AS within_hour,
    count(*) FILTER (micros > 3600e6 AND micros <= 86400e6) AS within_day,
    count(*) FILTER (micros > 86400e6) AS later,
    median(micros) / 1e6 AS median_gap_seconds,
    max(micros) / 1e6 AS max_gap_seconds
FROM gaps
WHERE micros IS NOT NULL
GROUP BY address
