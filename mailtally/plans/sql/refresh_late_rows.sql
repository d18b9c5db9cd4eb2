WITH messages AS (SELECT DISTINCT * FROM contact_feed),
source AS (FROM contacts UNION ALL BY NAME FROM messages),
fresh AS (
    WITH contacts AS (FROM source)
    SELECT * FROM ${metrics_daily} WHERE metric_date IN (SELECT created_at::DATE FROM messages)
)
SELECT * FROM fresh
UNION ALL
SELECT * EXCLUDE (created_at, updated_at) FROM stored_daily ANTI JOIN fresh USING (metric_date)
