WITH days AS (
    SELECT
        metric_date,
        count(DISTINCT address) FILTER (metric_date = first_day) AS new_addresses,
        count(DISTINCT address) FILTER (metric_date > first_day) AS returning_addresses
    FROM (
        SELECT *, min(metric_date) OVER (PARTITION BY address) AS first_day
        FROM ${dated_contact_rows}
    )
    GROUP BY metric_date
)
SELECT *, sum(new_addresses) OVER (ORDER BY metric_date)::BIGINT AS known_addresses FROM days
