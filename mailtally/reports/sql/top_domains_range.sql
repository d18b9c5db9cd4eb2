SELECT split_part(cleaned, '@', 2) AS domain, count(*) AS count
FROM ${report_slice}
WHERE address IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
