WITH sightings AS (SELECT DISTINCT metric_date AS seen_on, address FROM ${dated_contact_rows})
SELECT
    metric_date,
    count(DISTINCT address) FILTER (seen_on = metric_date) AS unique_1d,
    count(DISTINCT address) FILTER (seen_on > metric_date - 7) AS unique_7d,
    count(DISTINCT address) AS unique_30d
FROM (SELECT DISTINCT seen_on AS metric_date FROM sightings)
JOIN sightings ON seen_on BETWEEN metric_date - 29 AND metric_date
GROUP BY metric_date
