WITH months AS (
    SELECT
        date_trunc('month', metric_date)::DATE AS month_start,
        agency,
        100 * count(address) / count(*) AS pct,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS weight
    FROM ${dated_contact_rows}
    GROUP BY 1, 2
),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM months),
averages AS (
    SELECT month_start, sum(weight * pct) AS pct
    FROM earlier
    WHERE month_start IN (SELECT month_start FROM months)
    GROUP BY month_start
)
SELECT
    averages.month_start,
    coalesce(m.agency, e.agency) AS agency,
    coalesce(m.weight * (m.pct - e.pct), 0) AS quality_points,
    (coalesce(m.weight, 0) - coalesce(e.weight, 0)) * (coalesce(e.pct, m.pct) - averages.pct)
        AS mix_points
FROM months m
FULL JOIN earlier e ON m.month_start = e.month_start AND m.agency IS NOT DISTINCT FROM e.agency
JOIN averages ON averages.month_start = coalesce(m.month_start, e.month_start)
