SELECT address AS email, count(*) AS occurrences
FROM ${report_slice}
WHERE address IS NOT NULL
GROUP BY address
