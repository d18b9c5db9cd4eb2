WITH sums AS (
    SELECT date_trunc('month', metric_date)::DATE AS month_start, domain, sum(cnt)::BIGINT AS cnt
    FROM stored_domains
    GROUP BY ALL
),
ranked AS (
    SELECT
        month_start,
        row_number() OVER (PARTITION BY month_start ORDER BY cnt DESC, domain)::INT AS place,
        domain,
        cnt,
        coalesce(100 * cnt / nullif(sum(cnt) OVER (PARTITION BY month_start), 0), 0) AS share_pct
    FROM sums
)
SELECT this.*, earlier.place AS previous_place
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.domain = this.domain AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.place <= 10
