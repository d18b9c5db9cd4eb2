WITH days AS (
    SELECT agency, metric_date, count(*) AS total_rows, count(*) - count(address) AS bad_rows
    FROM ${dated_contact_rows}
    GROUP BY ALL
)
SELECT
    *,
    (sum(total_rows) OVER base)::BIGINT AS base_rows,
    (sum(bad_rows) OVER base)::BIGINT AS base_bad_rows
FROM days
WINDOW base AS (
    PARTITION BY agency
    ORDER BY metric_date
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY bad_rows >= 3 AND bad_rows * base_rows > 2 * base_bad_rows * total_rows
