WITH fresh AS (FROM ${domains_daily} WHERE metric_date BETWEEN '2025-09-01' AND '2025-09-30')
SELECT metric_date, domain, coalesce(fresh.cnt, stored.cnt) AS cnt
FROM stored_domains stored FULL JOIN fresh USING (metric_date, domain)
