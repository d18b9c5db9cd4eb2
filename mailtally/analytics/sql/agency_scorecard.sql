WITH counts AS (
    SELECT
        agency,
        date_trunc('month', metric_date)::DATE AS month_start,
        count(*) AS total,
        count(*) FILTER (has_email) AS with_email,
        count(address) AS valid,
        count(DISTINCT address) AS unique_valid
    FROM ${dated_contact_rows}
    GROUP BY ALL
),
months AS (
    SELECT
        *,
        coalesce(100 * valid / nullif(with_email, 0), 0) AS valid_pct,
        100 * unique_valid / total AS unique_pct
    FROM counts
)
SELECT
    this.*,
    earlier.valid_pct AS previous_valid_pct,
    (
        SELECT coalesce(100 * sum(valid) / nullif(sum(with_email), 0), 0)
        FROM counts
        WHERE month_start = this.month_start
    ) AS overall_valid_pct
FROM months this
LEFT JOIN months earlier
    ON earlier.agency IS NOT DISTINCT FROM this.agency
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
