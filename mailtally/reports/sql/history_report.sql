SELECT 'series' AS section, variable AS label, metric_date, value FROM ${stored_series}
UNION ALL BY NAME
SELECT 'total' AS section, label, value FROM ${stored_totals} UNPIVOT (value FOR label IN (*))
UNION ALL BY NAME
SELECT 'domain' AS section, domain AS label, cnt AS value FROM ${top_domains_history}
UNION ALL BY NAME
SELECT 'address' AS section, email AS label, occurrences AS value, first_seen, last_seen
FROM ${email_history_pages}
WHERE page = 0
