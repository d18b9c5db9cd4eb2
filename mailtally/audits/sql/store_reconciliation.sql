SELECT
    metric_date,
    domain,
    stored.cnt AS stored_cnt,
    source.cnt AS source_cnt,
    CASE
        WHEN stored.cnt IS NULL THEN 'missing'
        WHEN source.cnt IS NULL THEN 'stale'
        ELSE 'changed'
    END AS finding
FROM stored_domains stored FULL JOIN ${domains_daily} source USING (metric_date, domain)
WHERE stored.cnt IS DISTINCT FROM source.cnt
    AND metric_date IN (SELECT created_at::DATE FROM contacts)
