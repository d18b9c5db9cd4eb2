SELECT metric_date, domain, coalesce(fresh.cnt, stored.cnt) AS cnt
FROM stored_domains stored FULL JOIN ${domains_daily} fresh USING (metric_date, domain)
