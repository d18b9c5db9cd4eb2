WITH sightings AS (
    SELECT *, date_trunc('month', min(metric_date) OVER (PARTITION BY email))::DATE AS cohort_month
    FROM ${daily_email_counts}
),
cells AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, metric_date)::INT AS months_later,
        count(DISTINCT email) AS addresses
    FROM sightings
    GROUP BY ALL
)
SELECT *, 100 * addresses / cohort_size AS seen_pct
FROM cells
JOIN (SELECT cohort_month, addresses AS cohort_size FROM cells WHERE months_later = 0)
    USING (cohort_month)
