SELECT metric_date, domain, count(*) AS cnt
FROM ${dated_contact_rows}
WHERE address IS NOT NULL
GROUP BY ALL
