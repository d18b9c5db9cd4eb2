SELECT metric_date, address AS email, count(*) AS occurrences
FROM ${dated_contact_rows}
WHERE address IS NOT NULL
GROUP BY metric_date, address
